"""Evaluation jobs over the scores training runs gave to labelled clicks.

Groups are (run_id, epoch, split); rows with a null score are left out and a
click scored twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import metrics as M
from clicklens.operators.calibration import isotonic_steps
from clicklens.plans.sql import SCORED_SQL
from clicklens.sources.clicks import read_score_log

G = list(M.GROUP)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_log(spark, data_dir).select(*G, "label", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties half) with positive and negative counts per group."""
    return M.roc_auc(_scores(spark, data_dir))


ROC_AUC_SQL = f"""WITH {SCORED_SQL.strip()},
h AS (SELECT run_id, epoch, split, score, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label <> 1) AS n FROM scored GROUP BY ALL),
c AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, epoch, split ORDER BY score
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h)
SELECT run_id, epoch, split, CAST(sum(p) AS BIGINT) AS pos, CAST(sum(n) AS BIGINT) AS neg,
       CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY ALL"""


def grid_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the ROC curve sampled at thresholds i / 999, per group."""
    return M.grid_auc(_scores(spark, data_dir))


GRID_AUC_SQL = f"""WITH {SCORED_SQL.strip()},
t AS (SELECT range AS i, range / 999.0 AS u FROM range(0, 1000)),
r AS (
  SELECT s.run_id, s.epoch, s.split, t.i,
         count(*) FILTER (WHERE s.label = 1 AND s.score >= t.u) AS tp,
         count(*) FILTER (WHERE s.label <> 1 AND s.score >= t.u) AS fp
  FROM scored s CROSS JOIN t GROUP BY ALL
),
tot AS (SELECT run_id, epoch, split, count(*) FILTER (WHERE label = 1) AS p,
               count(*) FILTER (WHERE label <> 1) AS n FROM scored GROUP BY ALL),
f AS (
  SELECT r.*, tot.p, tot.n, r.tp / tot.p AS tpr, r.fp / tot.n AS fpr,
         coalesce(lag(r.fp / tot.n) OVER (PARTITION BY r.run_id, r.epoch, r.split ORDER BY r.i), 1.0) AS fpr_prev
  FROM r JOIN tot USING (run_id, epoch, split)
)
SELECT run_id, epoch, split,
       CASE WHEN max(p) = 0 OR max(n) = 0 THEN NULL ELSE sum(tpr * (fpr_prev - fpr)) END AS grid_auc
FROM f GROUP BY ALL"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from 2^20 score bins per group: bounded work however large the group."""
    return M.approx_roc_auc(_scores(spark, data_dir))


def threshold_rates(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """True and false positive rates at score >= threshold."""
    return M.threshold_rates(_scores(spark, data_dir), threshold)


THRESHOLD_RATES_SQL = f"""WITH {SCORED_SQL.strip()}
SELECT run_id, epoch, split,
  CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE label = 1 AND score >= 0.5)) / (count(*) FILTER (WHERE label = 1)) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE label <> 1) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE label <> 1 AND score >= 0.5)) / (count(*) FILTER (WHERE label <> 1)) END AS fpr
FROM scored GROUP BY ALL"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose rounded score equals the label."""
    return M.accuracy(_scores(spark, data_dir))


ACCURACY_SQL = f"""WITH {SCORED_SQL.strip()}
SELECT run_id, epoch, split, avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
  AS accuracy
FROM scored GROUP BY ALL"""


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the positive class at score > 0.5."""
    return M.precision_recall(_scores(spark, data_dir))


_PR_COUNTS = """count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
       count(*) FILTER (WHERE score > 0.5) AS pp, count(*) FILTER (WHERE label = 1) AS p"""

PRECISION_RECALL_SQL = f"""WITH {SCORED_SQL.strip()},
c AS (SELECT run_id, epoch, split, {_PR_COUNTS} FROM scored GROUP BY ALL)
SELECT run_id, epoch, split, tp / (pp + 1e-7) AS precision, tp / (p + 1e-7) AS recall FROM c"""


def f_beta(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """F-beta of the positive class (beta = 1 by default)."""
    return M.f_beta(_scores(spark, data_dir), beta)


F_BETA_SQL = f"""WITH {SCORED_SQL.strip()},
c AS (SELECT run_id, epoch, split, {_PR_COUNTS} FROM scored GROUP BY ALL),
pr AS (SELECT *, tp / (pp + 1e-7) AS pr, tp / (p + 1e-7) AS rc FROM c)
SELECT run_id, epoch, split, CASE WHEN p = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc + 1e-7) END AS f_beta FROM pr"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped binary cross-entropy."""
    return M.log_loss(_scores(spark, data_dir))


_BCE = """-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
          + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))"""

LOG_LOSS_SQL = f"""WITH {SCORED_SQL.strip()}
SELECT run_id, epoch, split, avg({_BCE}) AS log_loss FROM scored GROUP BY ALL"""


def match_weighted_loss(spark: SparkSession, data_dir: str, e1: float = 1.2, e2: float = 0.8) -> DataFrame:
    """Cross-entropy weighted by 1e-7 + e1 where the rounded score matches the label, else 1e-7 + e2."""
    return M.match_weighted_loss(_scores(spark, data_dir), e1, e2)


MATCH_WEIGHTED_LOSS_SQL = f"""WITH {SCORED_SQL.strip()}
SELECT run_id, epoch, split,
  avg({_BCE} * CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1e-7 + 1.2 ELSE 1e-7 + 0.8 END)
  AS weighted_loss
FROM scored GROUP BY ALL"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1."""
    return M.class_report(_scores(spark, data_dir))


CLASS_REPORT_SQL = f"""WITH {SCORED_SQL.strip()},
k AS (SELECT 0 AS class UNION ALL SELECT 1),
c AS (
  SELECT s.run_id, s.epoch, s.split, k.class,
         count(*) FILTER (WHERE s.label = k.class AND (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = k.class) AS hit,
         count(*) FILTER (WHERE (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = k.class) AS pred,
         count(*) FILTER (WHERE s.label = k.class) AS sup
  FROM scored s CROSS JOIN k GROUP BY ALL
),
m AS (SELECT *, CASE WHEN pred = 0 THEN 0.0 ELSE hit / pred END AS precision,
             CASE WHEN sup = 0 THEN 0.0 ELSE hit / sup END AS recall FROM c)
SELECT run_id, epoch, split, class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CAST(sup AS BIGINT) AS support
FROM m"""


def _valid_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _scores(spark, data_dir).filter(F.col("split") == "valid")
    return M.roc_auc(scores, ["run_id", "epoch"]).select("run_id", "epoch", "auc")


def running_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC per run and epoch with its exponential running mean (0.8 old, 0.2 new)."""
    return M.with_running_auc(_valid_auc(spark, data_dir)).select("run_id", "epoch", "auc", "running_auc")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by their best validation ROC AUC over all epochs."""
    return M.leaderboard(_valid_auc(spark, data_dir))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, log loss, accuracy and grid AUC per run, epoch and split."""
    scores = _scores(spark, data_dir)
    simple = M.scored(scores).groupBy(*G).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(M.cross_entropy()).alias("log_loss"),
        F.avg((M.predicted() == F.col("label")).cast("double")).alias("accuracy"),
    )
    return simple.join(M.grid_auc(scores), G, "left").select(*G, "rows", "log_loss", "accuracy", "grid_auc")


def early_stopping_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch where patience-0 early stopping on validation grid AUC ends each run, and the best epoch."""
    scores = _scores(spark, data_dir).filter(F.col("split") == "valid")
    per_epoch = M.grid_auc(scores, ["run_id", "epoch"])
    return M.early_stopping(per_epoch)


_VALID_AUC_SQL = f"""{SCORED_SQL.strip()},
vh AS (SELECT run_id, epoch, score, count(*) FILTER (WHERE label = 1) AS p,
              count(*) FILTER (WHERE label <> 1) AS n FROM scored WHERE split = 'valid' GROUP BY ALL),
vc AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, epoch ORDER BY score
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM vh),
va AS (SELECT run_id, epoch,
              CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
                   ELSE sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
       FROM vc GROUP BY ALL)"""

RUNNING_AUC_SQL = f"""WITH {_VALID_AUC_SQL},
r AS (SELECT run_id, epoch, auc, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k
      FROM va WHERE auc IS NOT NULL)
SELECT a.run_id, a.epoch, a.auc,
       sum(b.auc * CASE WHEN b.k = 1 THEN pow(0.8, a.k - 1) ELSE 0.2 * pow(0.8, a.k - b.k) END) AS running_auc
FROM r a JOIN r b ON a.run_id = b.run_id AND b.k <= a.k
GROUP BY a.run_id, a.epoch, a.auc"""

RUN_LEADERBOARD_SQL = f"""WITH {_VALID_AUC_SQL},
b AS (SELECT run_id, max(auc) AS best_auc FROM va WHERE auc IS NOT NULL GROUP BY run_id),
e AS (SELECT b.run_id, min(va.epoch) AS best_epoch, b.best_auc FROM b JOIN va ON va.run_id = b.run_id AND va.auc = b.best_auc
      GROUP BY b.run_id, b.best_auc)
SELECT run_id, best_epoch, best_auc, CAST(rank() OVER (ORDER BY best_auc DESC) AS INT) AS rank FROM e"""

TRAINING_HISTORY_SQL = f"""WITH g AS ({GRID_AUC_SQL}),
{SCORED_SQL.strip()},
s AS (SELECT run_id, epoch, split, count(*) AS rows, avg({_BCE}) AS log_loss,
             avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM scored GROUP BY ALL)
SELECT s.run_id, s.epoch, s.split, s.rows, s.log_loss, s.accuracy, g.grid_auc
FROM s LEFT JOIN g USING (run_id, epoch, split)"""

EARLY_STOPPING_EPOCH_SQL = f"""WITH g AS ({GRID_AUC_SQL}),
v AS (SELECT run_id, epoch, round(grid_auc, 12) AS grid_auc FROM g WHERE split = 'valid' AND grid_auc IS NOT NULL),
f AS (SELECT *, max(grid_auc) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before FROM v),
s AS (SELECT run_id, coalesce(min(epoch) FILTER (WHERE best_before IS NOT NULL AND grid_auc - best_before <= 1e-4),
                              max(epoch)) AS stop_epoch FROM f GROUP BY run_id),
u AS (SELECT v.*, s.stop_epoch FROM v JOIN s USING (run_id) WHERE v.epoch <= s.stop_epoch),
b AS (SELECT run_id, stop_epoch, max(grid_auc) AS best_grid_auc FROM u GROUP BY ALL)
SELECT b.run_id, CAST(b.stop_epoch AS INT) AS stop_epoch, CAST(min(u.epoch) AS INT) AS best_epoch, b.best_grid_auc
FROM b JOIN u ON u.run_id = b.run_id AND u.grid_auc = b.best_grid_auc
GROUP BY b.run_id, b.stop_epoch, b.best_grid_auc"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The install rate that each score of the valid clicks stands for, as rising steps per run and epoch."""
    return isotonic_steps(_scores(spark, data_dir).where("split = 'valid'"))


SCORE_CALIBRATION_SQL = f"""WITH {SCORED_SQL.strip()},
h AS (SELECT run_id, epoch, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p
      FROM scored WHERE split = 'valid' GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS up_to_n, sum(p) OVER w AS up_to_p
      FROM h WINDOW w AS (PARTITION BY run_id, epoch ORDER BY score)),
-- the best rising fit at i is the highest, over starts up to i, of the lowest mean of any run from there past i
m AS (SELECT a.run_id, a.epoch, b.i, min((b.up_to_p - a.up_to_p + a.p) / (b.up_to_n - a.up_to_n + a.n)) OVER
        (PARTITION BY a.run_id, a.epoch, a.i ORDER BY b.i DESC) AS lowest
      FROM c a JOIN c b ON a.run_id = b.run_id AND a.epoch = b.epoch AND a.i <= b.i),
v AS (SELECT run_id, epoch, i, max(lowest) AS probability FROM m GROUP BY ALL)
SELECT run_id, epoch, row_number() OVER (PARTITION BY run_id, epoch ORDER BY probability) AS step,
       min(score), max(score), CAST(sum(n) AS BIGINT), CAST(sum(p) AS BIGINT), probability
FROM c JOIN v USING (run_id, epoch, i) GROUP BY run_id, epoch, probability"""
