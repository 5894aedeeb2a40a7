"""DuckDB SQL equivalents of the ``customers`` plans."""

from tillroll.plans.inputs_sql import HISTORY


def build_rfm_sql(lines: str) -> str:
    """Build a query that computes per-customer RFM metrics from a relation of clean order lines."""
    return f"""
        SELECT user_id, min(date) AS first_date, max(date) AS last_date,
            (max(max(date)) OVER () + 1 - max(date))::INT AS recency_days,
            count(DISTINCT order_id) AS frequency, round(sum(total_amount), 2) AS monetary
        FROM {lines} WHERE date NOTNULL GROUP BY 1"""


RFM_METRICS = build_rfm_sql(HISTORY)

_SCORED = f"""(
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM ({RFM_METRICS}))"""

RFM_SCORES = f"SELECT user_id, r_score, f_score, m_score FROM {_SCORED}"

RFM_SEGMENTS = f"""
    SELECT *, monetary / sum(monetary) OVER () AS revenue_share
    FROM (
        SELECT r_score, f_score, m_score, count(*) AS n_users, avg(recency_days) AS mean_recency_days,
            avg(frequency) AS mean_frequency, sum(monetary) AS monetary
        FROM {_SCORED} GROUP BY 1, 2, 3)"""

RFM_MONTHLY_SNAPSHOTS = f"""
    WITH lines AS (SELECT * FROM {HISTORY} WHERE date NOTNULL),
    months AS (SELECT DISTINCT year_month, last_day(date) AS month_end FROM lines)
    SELECT user_id, months.year_month, (month_end + 1 - max(date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, round(sum(total_amount), 2) AS monetary
    FROM lines JOIN months ON date <= month_end
    GROUP BY user_id, months.year_month, month_end"""

_MONTH_SCORES = " || ".join(
    f"(1 + 5 * (rank() OVER (month ORDER BY {sort_key}) - 1) // count(*) OVER month)::VARCHAR"
    for sort_key in ("recency_days DESC", "frequency", "monetary")
)

RFM_SEGMENT_MIGRATION = f"""
    SELECT year_month, from_segment, to_segment, count(*) AS n_users,
        count(*) / sum(count(*)) OVER (PARTITION BY year_month, from_segment) AS share
    FROM (
        SELECT *, lag(to_segment, 1, 'new') OVER (PARTITION BY user_id ORDER BY year_month) AS from_segment
        FROM (
            SELECT *, {_MONTH_SCORES} AS to_segment
            FROM ({RFM_MONTHLY_SNAPSHOTS}) WINDOW month AS (PARTITION BY year_month)))
    GROUP BY 1, 2, 3"""

COHORT_RETENTION = f"""
    SELECT cohort_month, months_since, n_users,
        n_users / first(n_users) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention, total_amount
    FROM (
        SELECT strftime(first_date, '%Y-%m') AS cohort_month, date_diff('month', first_date, date)::INT AS months_since,
            count(DISTINCT user_id) AS n_users, sum(total_amount) AS total_amount
        FROM (SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date FROM {HISTORY} WHERE date NOTNULL)
        GROUP BY 1, 2)"""
