"""Reports over stored classifier scores: per-label scores, summaries and validation loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import evaluation as EV
from casebook.plans.common import Tables, materialize, new_run_folder
from casebook.session import path_exists, workspace

GROUPS = ["run_id", "split"]
RUN = ["run_id", "model_name"]
FIGURES = ["validation_accuracy", "validation_macro_f1", "test_accuracy", "test_macro_f1"]
#: Macro F1 scores this close to the best one tie.
TIE = 1e-9


def report_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.report_per_label(Tables(spark, tables_dir)("ticket_scores"), GROUPS)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.report_summary(Tables(spark, tables_dir)("ticket_scores"), GROUPS)


def validation_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return EV.validation_loss(t("ticket_scores"), GROUPS, t.domains["category"])


def run_figures(scores: DataFrame) -> DataFrame:
    """Validation and test accuracy and macro F1 of each run and model, and when it last scored."""
    summary = EV.report_summary(scores, [*RUN, "split"])
    figures = [F.max(F.when(F.col("split") == split, F.col(source))).alias(f"{split}_{source}")
               for split in ("validation", "test") for source in ("accuracy", "macro_f1")]
    last = scores.groupBy(*RUN).agg(F.max("scored_at").alias("last_scored_at"))
    return summary.groupBy(*RUN).agg(*figures).join(last, RUN).select(*RUN, *FIGURES, "last_scored_at")


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest entry of each run and model ever registered."""
    entries = spark.read.parquet(folder)
    newest = F.max_by(F.struct(*[c for c in entries.columns if c not in RUN]), "registered_at").alias("e")
    return entries.groupBy(*RUN).agg(newest).select(*RUN, "e.*")


def register_runs(spark: SparkSession, figures: DataFrame, folder: str, logged: DataFrame | None = None) -> None:
    """Append the runs whose figures the history does not hold yet.

    ``logged`` is the table of trained runs, from which an entry takes its run's parameters.
    """
    if logged is None:
        entries = figures.withColumn("params", F.lit(None).cast("string"))
    else:
        entries = figures.join(logged.groupBy(*RUN).agg(F.max("params").alias("params")), RUN, "left")
    if path_exists(spark, folder):
        known = read_run_history(spark, folder).alias("known")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in entries.columns]
        entries = entries.alias("new").join(known, same, "left_anti")
    entries.withColumn("registered_at", F.current_timestamp()).write.mode("append").parquet(folder)


def run_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Register every scoring run in a lasting history and mark the best one by validation macro F1.

    Of tied runs the lowest run_id, then model_name, is selected; without validation rows none is.
    """
    t = Tables(spark, tables_dir)
    figures = materialize(run_figures(t("ticket_scores")), f"{new_run_folder(t.spark, 'run-figures')}/figures")
    logged = f"{workspace(t.spark)}/runs"
    register_runs(t.spark, figures, folder or f"{workspace(t.spark)}/run_history",
                  t.spark.read.parquet(logged) if path_exists(t.spark, logged) else None)
    best = figures.agg(F.max("validation_macro_f1")).first()[0]
    tied = figures.where(F.col("validation_macro_f1") >= F.lit(best) - TIE).orderBy(*RUN).first()
    selected = F.struct(*RUN) == F.struct(F.lit(tied.run_id), F.lit(tied.model_name)) if tied else F.lit(False)
    return figures.withColumn("selected", selected)


RUN_HISTORY_SQL = """
WITH labels AS (SELECT run_id, model_name, split, true_label AS label FROM ticket_scores
                UNION SELECT run_id, model_name, split, predicted_label FROM ticket_scores),
per AS (SELECT l.run_id, l.model_name, l.split, l.label,
          2.0 * COUNT(*) FILTER (s.true_label = l.label AND s.predicted_label = l.label)
            / (COUNT(*) FILTER (s.true_label = l.label) + COUNT(*) FILTER (s.predicted_label = l.label)) AS f1
        FROM labels l JOIN ticket_scores s USING (run_id, model_name, split) GROUP BY ALL),
f AS (SELECT run_id, model_name, AVG(f1) FILTER (split = 'validation') AS v, AVG(f1) FILTER (split = 'test') AS t
      FROM per GROUP BY ALL),
a AS (SELECT run_id, model_name, MAX(scored_at) AS last_scored_at,
        AVG(CAST(true_label = predicted_label AS INTEGER)) FILTER (split = 'validation') AS v,
        AVG(CAST(true_label = predicted_label AS INTEGER)) FILTER (split = 'test') AS t
      FROM ticket_scores GROUP BY ALL)
SELECT run_id, model_name, a.v AS validation_accuracy, f.v AS validation_macro_f1, a.t AS test_accuracy,
  f.t AS test_macro_f1, last_scored_at,
  f.v IS NOT NULL AND row_number() OVER (
    ORDER BY COALESCE(f.v >= (SELECT MAX(v) FROM f) - 1e-9, false) DESC, run_id, model_name) = 1 AS selected
FROM a JOIN f USING (run_id, model_name)
"""

REPORT_PER_LABEL_SQL = """
WITH s AS (SELECT run_id, split, true_label, predicted_label FROM ticket_scores),
labels AS (SELECT run_id, split, true_label AS label FROM s UNION SELECT run_id, split, predicted_label FROM s),
m AS (
  SELECT l.run_id, l.split, l.label,
    (SELECT COUNT(*) FROM s WHERE s.run_id = l.run_id AND s.split = l.split AND s.true_label = l.label) AS support,
    (SELECT COUNT(*) FROM s WHERE s.run_id = l.run_id AND s.split = l.split AND s.predicted_label = l.label) AS pred,
    (SELECT COUNT(*) FROM s WHERE s.run_id = l.run_id AND s.split = l.split AND s.true_label = l.label
       AND s.predicted_label = l.label) AS tp
  FROM labels l),
p AS (SELECT run_id, split, label, support,
        CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM m)
SELECT run_id, split, label, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CAST(support AS BIGINT) AS support
FROM p
"""

REPORT_SUMMARY_SQL = f"""
WITH per AS ({REPORT_PER_LABEL_SQL}),
agg AS (SELECT run_id, split, AVG(precision) AS macro_precision, AVG(recall) AS macro_recall, AVG(f1) AS macro_f1,
          SUM(precision * support) / SUM(support) AS weighted_precision,
          SUM(recall * support) / SUM(support) AS weighted_recall,
          SUM(f1 * support) / SUM(support) AS weighted_f1
        FROM per GROUP BY run_id, split),
tot AS (SELECT run_id, split, CAST(COUNT(*) AS BIGINT) AS rows,
          AVG(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM ticket_scores GROUP BY run_id, split)
SELECT tot.run_id, tot.split, rows, accuracy, macro_precision, macro_recall, macro_f1,
  weighted_precision, weighted_recall, weighted_f1
FROM tot JOIN agg USING (run_id, split)
"""

VALIDATION_LOSS_SQL = """
WITH classes AS (SELECT list(value ORDER BY position) AS c FROM field_domains WHERE field = 'category'),
s AS (SELECT run_id, split, true_label, predicted_label,
        class_probabilities[list_position((SELECT c FROM classes), true_label)] AS p
      FROM ticket_scores)
SELECT run_id, split, CAST(COUNT(*) AS BIGINT) AS rows,
  AVG(-ln(LEAST(GREATEST(p, 1e-15), 1 - 1e-15))) AS loss,
  AVG(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY run_id, split
"""
