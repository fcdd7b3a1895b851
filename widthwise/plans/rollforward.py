"""How the total balance of each state moved from month to month during the load.

Only accounts that a month changed are compared; all others enter through the
running totals of their state. So the work follows the number of changes and
not that of accounts times months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widthwise.operators import conform
from widthwise.plans.history import accepted_batches, versions_of_accounts
from widthwise.plans.loads import loaded_store
from widthwise.sources.tables import read_table

MOVES = ("added", "changed", "moved_in", "moved_out")
MONEY = "decimal(22,2)"


def monthly_moves(versions: DataFrame) -> DataFrame:
    """Month, state, the four kinds of moves, and by how many accounts the state grew. Months without change are left out."""
    held = F.struct("state", F.coalesce("balance", F.lit(0)).cast(MONEY).alias("balance"))
    closing = (versions.select("id", F.trunc("valid_from", "month").alias("month"), "version", held.alias("held"))
               .groupBy("id", "month").agg(F.max_by("held", "version").alias("now")))
    before = F.lag("now").over(Window.partitionBy("id").orderBy(F.col("month").asc_nulls_first()))
    changes = closing.withColumn("before", before).where(F.col("month").isNotNull())
    new, stayed = F.col("before").isNull(), F.col("before.state") == F.col("now.state")
    zero = F.lit(0).cast(MONEY)

    def move(state, growth, **amounts):
        return F.struct(state.alias("state"), F.lit(growth).alias("growth") if isinstance(growth, int) else growth.alias("growth"),
                        *[amounts.get(m, zero).cast(MONEY).alias(m) for m in MOVES])

    balance, earlier = F.col("now.balance"), F.col("before.balance")
    into = move(F.col("now.state"), F.when(F.coalesce(stayed, F.lit(False)), 0).otherwise(1),
                added=F.when(new, balance).otherwise(zero), changed=F.when(stayed, balance - earlier).otherwise(zero),
                moved_in=F.when(~stayed, balance).otherwise(zero))
    out = F.when(~stayed, move(F.col("before.state"), -1, moved_out=earlier))
    moves = changes.select("month", F.explode(F.array_compact(F.array(into, out))).alias("move")).select("month", "move.*")
    return moves.groupBy("month", "state").agg(*[F.sum(c).alias(c) for c in ("growth", *MOVES)])


def roll_forward(start: DataFrame, moves: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Opening and closing balances of every month and state that had accounts: one row per month and state.

    start: the accounts before the load. Months run from the first to the last batch.
    """
    month = F.trunc("received_at", "month")
    months = load_batches.agg(F.sequence(F.min(month), F.max(month), F.expr("interval 1 month")).alias("months"))
    opening = start.groupBy("state").agg(F.count("*").alias("start_accounts"), F.coalesce(F.sum("balance"), F.lit(0)).alias("start"))
    states = opening.join(moves.select("state").distinct(), "state", "full")
    # one row, joined to one row per state
    grid = states.join(F.broadcast(months), F.lit(True)).select("*", F.explode("months").alias("month")).drop("months")
    filled = grid.join(moves, ["month", "state"], "left").fillna(0)
    so_far = Window.partitionBy("state").orderBy("month")
    gain = F.col("added") + F.col("changed") + F.col("moved_in") - F.col("moved_out")
    closing = F.col("start") + F.sum(gain).over(so_far)
    accounts = F.col("start_accounts") + F.sum("growth").over(so_far)
    return (filled.select("*", accounts.alias("accounts"), closing.alias("closing"), gain.alias("gain"))
            .where((F.col("accounts") > 0) | (F.col("accounts") - F.col("growth") > 0))
            .select("month", "state", "accounts", (F.col("closing") - F.col("gain")).cast(MONEY).alias("opening"),
                    *[F.col(m).cast(MONEY).alias(m) for m in MOVES], F.col("closing").cast(MONEY).alias("closing")))


def balance_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """The monthly account of balances by state, over the whole load."""
    store = loaded_store(spark, root)
    batches = read_table(spark, root, "load_batches")
    start = spark.read.parquet(store.versions()[0].table)
    lines = conform.conformed_lines(read_table(spark, root, "batch_rows"), batches)
    return roll_forward(start, monthly_moves(versions_of_accounts(start, lines, accepted_batches(store))), batches)
