"""Finding the differing records of two large, mostly equal extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_RECORDS = 1000


def differing_records(before: DataFrame, after: DataFrame, part_records: int = PART_RECORDS) -> DataFrame:
    """Records that stand more often in one extract than in the other: (record, before_count, after_count).

    Both sides have one text column. Records are dealt to parts of about
    ``part_records`` by their hash, and each side is summed up to a count and a
    sum of hashes for each part. Only records of parts whose sums differ are
    shuffled and compared, so two nearly equal extracts cost little more than
    reading them. The order of records doesn't matter. Different parts have
    equal sums with a chance of about one in 2^64.
    """
    def side(records: DataFrame, sign: int) -> DataFrame:
        return records.select(F.col(records.columns[0]).alias("record"), F.lit(sign).alias("sign"))

    parts = before.count() // part_records + 1
    record_hash = F.xxhash64("record")
    # another seed than the hash that is summed up, as that is nearly the same number within a part otherwise
    both = side(before, -1).union(side(after, 1)).withColumn("part", F.pmod(F.xxhash64(F.lit(1), "record"), F.lit(parts)))
    differing = (both.groupBy("part")
                 .agg(F.sum("sign").alias("rows"), F.sum(record_hash.cast("decimal(20,0)") * F.col("sign")).alias("sums"))
                 .where("rows != 0 or sums != 0").select("part"))
    return (both.join(differing, "part", "left_semi").groupBy("record")
            .agg(F.count_if(F.col("sign") < 0).alias("before_count"), F.count_if(F.col("sign") > 0).alias("after_count"))
            .where("before_count != after_count"))
