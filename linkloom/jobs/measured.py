"""Jobs that report quality metrics alongside their results.

Each job reads a directory of tables, writes its result, and writes its metrics to the single-row
``report`` table. A metric is null if there were too few held-out labels to compute it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.learning.links import predict_links
from linkloom.learning.spam import score_spam
from linkloom.learning.topics import predict_topics
from linkloom.operators.communities import louvain_communities
from linkloom.operators.rank_variants import pagerank_until_converged
from linkloom.sources.folders import child
from linkloom.sources.parquet import save_table
from linkloom.sources.tables import Tables
from linkloom.sources.word_files import read_word_files


def _write_with_metrics(
    df: DataFrame, output: str, name: str, **metrics: float | None
) -> DataFrame:
    metric_columns = [
        lit(value)
        .cast("long" if isinstance(value, int) else "double")
        .alias(metric_name)
        for metric_name, value in metrics.items()
    ]
    saved_df = save_table(df, child(output, name))
    save_table(
        df.sparkSession.range(0, 1, 1, 1).select(metric_columns),
        child(output, "report"),
    )
    return saved_df


def rank_to_convergence(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the follow graph's standard PageRank to ``ranks``; report iterations and last delta."""
    result = pagerank_until_converged(Tables(spark, source).follows())
    metrics = {"iterations": result.iterations, "last_change": result.last_change}
    return _write_with_metrics(result.ranks, output, "ranks", **metrics)


def find_communities(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the Louvain ``communities`` of the follow graph and report their modularity."""
    result = louvain_communities(Tables(spark, source).follows())
    return _write_with_metrics(
        result.members, output, "communities", modularity=result.modularity
    )


def score_follow_offers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``scores`` for the suggested follows and report the held-out ROC AUC."""
    tables = Tables(spark, source)
    result = predict_links(tables.read("follow_offers"), tables.follows())
    return _write_with_metrics(
        result.rows, output, "scores", area_under_roc=result.quality
    )


def score_spam_accounts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write spam ``scores`` for the accounts and report the held-out ROC AUC."""
    tables = Tables(spark, source)
    result = score_spam(tables.accounts("n_words", "is_spam"), tables.follows())
    return _write_with_metrics(
        result.rows, output, "scores", area_under_roc=result.quality
    )


def label_topics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write predicted ``topics`` for the word-file documents and report the held-out accuracy."""
    tables = Tables(spark, source)
    files = read_word_files(spark, tables.path("word_files")).accepted
    result = predict_topics(files, tables.read("file_topics"))
    return _write_with_metrics(result.rows, output, "topics", accuracy=result.quality)
