"""DuckDB SQL equivalents of ``features``."""

from itertools import combinations

from tillroll.plans.inputs_sql import DELIVERED, HISTORY
from tillroll.schema import FEATURE_COLUMNS, PREPARED_COLUMNS

_LINE_ID_COLUMNS = "user_id, order_id, product_id, event_time"


def _index_labels_sql(relation: str) -> str:
    return f"""(
        SELECT line.*, brands.label IS NULL AS unseen_brand, categories.label IS NULL AS unseen_category,
            coalesce(brands.label_idx, (SELECT count(*) FROM labels WHERE feature = 'brand')) AS brand_idx,
            coalesce(categories.label_idx, (SELECT count(*) FROM labels WHERE feature = 'category')) AS category_idx
        FROM {relation} AS line
        LEFT JOIN labels AS brands ON brands.feature = 'brand' AND brands.label = line.brand
        LEFT JOIN labels AS categories ON categories.feature = 'category' AND categories.label = line.category)"""


def build_model_ctes(relation: str) -> str:
    """Build a WITH clause that defines ``training`` and the ``labels`` and ``moments`` CTEs fitted on it."""
    means = ", ".join(f"avg({name})" for name in FEATURE_COLUMNS)
    stddevs = ", ".join(f"coalesce(stddev_samp({name}), 0)" for name in FEATURE_COLUMNS)
    return f"""
        WITH training AS {relation},
        labels AS (
            SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, label) - 1)::DOUBLE AS label_idx
            FROM (
                SELECT 'brand' AS feature, brand AS label, count(*) AS n_rows FROM training GROUP BY 2
                UNION ALL SELECT 'category', category, count(*) FROM training GROUP BY 2)),
        moments AS (SELECT [{means}] AS means, [{stddevs}] AS deviations FROM {_index_labels_sql("training")})"""


def encoded(relation: str) -> str:
    """Build a subquery that adds label indexes and feature vectors to clean lines; requires ``build_model_ctes``."""
    return f"""(
        SELECT *, [if(deviations[i] = 0, 0, (features_raw[i] - means[i]) / deviations[i]) FOR i IN range(1, 6)]
            AS features_scaled
        FROM (SELECT *, [{", ".join(FEATURE_COLUMNS)}]::DOUBLE[] AS features_raw FROM {_index_labels_sql(relation)}), moments)"""


HISTORY_MODEL = build_model_ctes(HISTORY)

ENCODE_ORDER_FEATURES = (
    f"{HISTORY_MODEL} SELECT {', '.join(PREPARED_COLUMNS)} FROM {encoded('training')}"
)

BRAND_INDEXES = f"{HISTORY_MODEL} SELECT {_LINE_ID_COLUMNS}, brand, brand_idx FROM {_index_labels_sql('training')}"

CATEGORY_INDEXES = f"{HISTORY_MODEL} SELECT {_LINE_ID_COLUMNS}, category, category_idx FROM {_index_labels_sql('training')}"

UNSCALED_FEATURES = f"{HISTORY_MODEL} SELECT {_LINE_ID_COLUMNS}, features_raw FROM {encoded('training')}"

SCALED_FEATURES = f"{HISTORY_MODEL} SELECT {_LINE_ID_COLUMNS}, features_raw, features_scaled FROM {encoded('training')}"

LABEL_INDEXES = f"{HISTORY_MODEL} SELECT * FROM labels"

SCALER_STATISTICS = f"""{HISTORY_MODEL}
    SELECT unnest(range(5))::INT AS slot, unnest({list(FEATURE_COLUMNS)}) AS feature, unnest(means) AS mean,
        unnest(deviations) AS stddev
    FROM moments"""

FEATURE_CORRELATION = f"{HISTORY_MODEL}, lines AS {_index_labels_sql('training')} " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM lines"
    for a, b in combinations(FEATURE_COLUMNS, 2)
)

ENCODE_DELIVERIES = f"""{HISTORY_MODEL}
    SELECT delivery_date, {_LINE_ID_COLUMNS}, brand, category, price, brand_idx, category_idx, features_scaled
    FROM {encoded(DELIVERED)}"""

FEATURE_DRIFT = f"""{HISTORY_MODEL}
    SELECT delivery_date, count(*) AS n_rows, count(*) FILTER (unseen_brand) AS n_unseen_brand,
        count(*) FILTER (unseen_category) AS n_unseen_category, avg(features_scaled[1]) AS price_shift,
        avg(features_scaled[4]) AS brand_shift, avg(features_scaled[5]) AS category_shift
    FROM {encoded(DELIVERED)} GROUP BY 1"""

_MERGED = f"""(
    SELECT * FROM (FROM {HISTORY} UNION ALL BY NAME FROM {DELIVERED})
    QUALIFY row_number() OVER (
        PARTITION BY raw_time, order_id, product_id, user_id ORDER BY delivery_date DESC NULLS LAST) = 1)"""

REFIT_AND_REENCODE = f"""
    WITH earlier AS ({LABEL_INDEXES}),
    lines AS ({build_model_ctes(_MERGED)} SELECT * FROM {encoded("training")}),
    labelled AS (
        SELECT year_month, unnest(['brand', 'category']) AS feature, unnest([brand, category]) AS label,
            unnest([brand_idx, category_idx]) AS new_idx, unnest(features_scaled[4:5]) AS slot, features_scaled
        FROM lines),
    compared AS (
        SELECT *, coalesce(label_idx, n_labels) AS old_idx
        FROM labelled LEFT JOIN earlier USING (feature, label)
        JOIN (SELECT feature, count(*) AS n_labels FROM earlier GROUP BY 1) USING (feature))
    SELECT year_month, feature, label, count(*) AS n_rows, old_idx, new_idx, old_idx <> new_idx AS moved,
        max(slot) AS new_scaled, avg(features_scaled[1]) AS mean_scaled_price
    FROM compared GROUP BY year_month, feature, label, old_idx, new_idx"""
