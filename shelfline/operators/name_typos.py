"""Names that are one or two characters away from another name of their column.

Two names within two edits have a text in common that each becomes by leaving out at most two of its characters.
Short names are brought together by such texts. Long ones would have too many; they are cut into three parts, one
of which two edits leave whole and move by at most two characters. Only names brought together are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.quality import composed, unpivoted
from shelfline.session import checkpoint_root

COLUMNS = ["sku", "supplier_name", "location"]
EDITS = 2
_SHORT = 32  # characters


def _left_out(names: Column) -> Column:
    """The texts themselves and all that they become without one character."""
    return F.array_distinct(F.flatten(F.transform(names, lambda t: F.concat(F.array(t), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), t.substr(i + 1, F.length(t))))))))


def _parts(name: Column, stored: bool) -> Column:
    """Keys of a long name: its length and its thirds. Asked for, those of all lengths within reach, taken from
    all places that two edits can move them from."""
    def third(length: Column, i: int, shift: int) -> Column:
        start, stop = F.floor(length * i / 3).cast("int"), F.floor(length * (i + 1) / 3).cast("int")
        return F.concat(length.cast("string"), F.lit(f" {i} "), name.substr(F.greatest(start + shift + 1, F.lit(1)), stop - start))

    reach = [0] if stored else range(-EDITS, EDITS + 1)
    return F.array_distinct(F.array(*[third(F.length(name) + more, i, shift) for more in reach for i in range(3) for shift in reach]))


def name_typos(conformed: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """Pairs of names at a distance of one or two characters to insert, delete or replace: ``name``, the one in more rows
    (of equally many the smaller), ``typo``, the other one, their rows and the distance.

    Spellings that differ only in case, outer spaces or the Unicode form of accents are one name. Names whose
    numbers differ, leading zeros aside, are different things and no pair."""
    counted = unpivoted(conformed, columns).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    names = counted.groupBy("column_name", F.trim(F.lower(composed("value"))).alias("name")).agg(F.sum("n").alias("n"))
    numbers = F.transform(F.regexp_extract_all("name", F.lit("[0-9]+"), F.lit(0)), lambda d: F.regexp_replace(d, "^0+", ""))
    checkpoint_root(conformed.sparkSession)
    names = names.withColumn("numbers", F.array_join(numbers, " ")).checkpoint(eager=True)

    def keyed(keys: Column, some: Column, side: str) -> DataFrame:
        exploded = names.where(some).withColumn("text", F.explode(keys))
        return exploded.select(F.col("column_name"), F.xxhash64("column_name", "numbers", "text").alias("key"),
                               *(F.col(c).alias(f"{c}_{side}") for c in ("name", "numbers", "n")))

    name, size = F.col("name"), F.length("name")
    short, long = size <= _SHORT, size > _SHORT - EDITS
    near = [(keyed(_left_out(_left_out(F.array(name))), short, "a"), keyed(_left_out(_left_out(F.array(name))), short, "b")),
            (keyed(_parts(name, True), long, "a"), keyed(_parts(name, False), long, "b"))]
    pairs = None
    for a, b in near:
        found = a.join(b, ["column_name", "key"]).where("name_a != name_b AND numbers_a = numbers_b").drop("key", "numbers_a", "numbers_b")
        pairs = found if pairs is None else pairs.unionAll(found)
    more = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("name_a") < F.col("name_b")))
    ordered = pairs.select("column_name", *(F.when(more, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(out) for c, x, y, out in (
        ("name", "a", "b", "name"), ("name", "b", "a", "typo"), ("n", "a", "b", "name_rows"), ("n", "b", "a", "typo_rows")))).distinct()
    return ordered.withColumn("distance", F.levenshtein("name", "typo", EDITS)).where("distance > 0")
