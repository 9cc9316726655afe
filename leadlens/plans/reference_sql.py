"""DuckDB SQL that states the result of the landed-score queries, as an independent check.

Each statement reads the landed tables registered as views under their own names.
"""

# Tier cut-offs of ICP scores: Strong, Likely and Weak ICP from 75, 55 and 35.
_SCORED = "SELECT *, CASE WHEN outcome_class = 'paying' THEN 1 ELSE 0 END AS y, icp_score / 100.0 AS p " \
          "FROM icp_scores WHERE icp_score IS NOT NULL"

SALES_FOCUS_SQL = f"""
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(icp_score >= 75) AS BIGINT) AS strong,
       CAST(count_if(icp_score >= 55 AND icp_score < 75) AS BIGINT) AS likely,
       CAST(count_if(icp_score >= 55) AS BIGINT) AS focus,
       100.0 * count_if(icp_score >= 55) / count(*) AS focus_pct
FROM ({_SCORED}) GROUP BY run_id
"""

SCORE_SUMMARY_SQL = f"""
SELECT run_id, grp AS "group", CAST(count(*) AS BIGINT) AS n, avg(icp_score) AS mean_score,
       min(icp_score) AS min_score, max(icp_score) AS max_score
FROM (SELECT *, CASE outcome_class WHEN 'paying' THEN 'paying' WHEN 'canceled' THEN 'churned' END AS grp
      FROM ({_SCORED})) WHERE grp IS NOT NULL GROUP BY run_id, grp
"""

BRIER_SCORE_SQL = f"""
SELECT run_id, CAST(count(*) AS BIGINT) AS n, avg((p - y) * (p - y)) AS brier FROM ({_SCORED}) GROUP BY run_id
"""

CONFUSION_F1_SQL = f"""
SELECT run_id, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT run_id, count_if(p < 0.5 AND y = 0) AS tn, count_if(p >= 0.5 AND y = 0) AS fp,
             count_if(p < 0.5 AND y = 1) AS fn, count_if(p >= 0.5 AND y = 1) AS tp
      FROM ({_SCORED}) GROUP BY run_id)
"""

ROC_AUC_SQL = f"""
WITH s AS ({_SCORED}),
r AS (SELECT run_id, y, rank() OVER (PARTITION BY run_id ORDER BY p) AS lo,
             count(*) OVER (PARTITION BY run_id, p) AS ties FROM s),
u AS (SELECT run_id, count_if(y = 1) AS pos, count_if(y = 0) AS neg,
             sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM r GROUP BY run_id)
SELECT run_id, CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives,
       CASE WHEN pos = 0 OR neg = 0 THEN 0.0 ELSE (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS roc_auc
FROM u
"""

REFERENCE_SQL = {
    "sales_focus": SALES_FOCUS_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "brier_score": BRIER_SCORE_SQL,
    "confusion_f1": CONFUSION_F1_SQL,
    "roc_auc": ROC_AUC_SQL,
}
