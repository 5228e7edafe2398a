"""Expected number of steps to absorption in a Markov chain, computed from transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from casedesk.sources.scratch import materialize, workspace

# Probabilities below this are negligible in double precision.
EPSILON = 1e-15


def compute_expected_moves(transitions: DataFrame) -> DataFrame:
    """Return the `visits` and expected remaining `moves` for each `state`.

    `transitions` has a `count` per `state` and `successor`; a null successor ends a path.

    A sparse matrix holds the n-step transition probabilities and, under a null successor, the
    expected number of moves within the first n steps. A self-join squares it, doubling n, so the
    number of iterations is logarithmic in the path length.
    """
    spark = transitions.sparkSession
    is_terminal = col("successor").isNull()
    with workspace(spark, "chain") as store:
        transitions = store(transitions)
        visits = transitions.groupBy("state").agg(F.sum("count").alias("visits"))
        probs = transitions.filter(~is_terminal).join(visits, "state")
        probs = probs.select("state", "successor", col("count") / col("visits"))
        matrix = store(
            _sum_and_prune(probs.union(probs.withColumn("successor", lit(None))))
        )
        while not matrix.filter(~is_terminal).isEmpty():
            # Spark sizes tasks by input, so it would use too few for the much larger join output.
            repartitioned = matrix.repartition(
                spark.sparkContext.defaultParallelism, "state"
            )
            joined = repartitioned.join(
                matrix.toDF("successor", "beyond", "onward"), "successor"
            )
            products = joined.select("state", "beyond", col("value") * col("onward"))
            matrix = store(_sum_and_prune(products.union(matrix.filter(is_terminal))))
        moves = visits.join(matrix.filter(is_terminal), "state", "left")
        expected = moves.select("state", "visits", zeroifnull("value").alias("moves"))
        return materialize(expected, "moves")


def _sum_and_prune(entries: DataFrame) -> DataFrame:
    renamed = entries.toDF("state", "successor", "value")
    sums = renamed.groupBy("state", "successor").agg(F.sum("value").alias("value"))
    return sums.filter(col("value") > EPSILON)
