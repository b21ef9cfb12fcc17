"""Independent SQL statements of what several jobs return, written for
DuckDB over the raw tables registered as views under their own names.

They are a second, straightforward formulation (single-machine windows and
joins) used by the tests to check the Spark jobs row for row; they are not
used by the jobs themselves.
"""

from __future__ import annotations

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _ts(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), '{TIME_PATTERN}') THEN TRY_CAST(trim({col}) AS TIMESTAMP) END)"


def _zip(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({col}) AS DOUBLE)) AS BIGINT) END)"
    )


LATEST_REVIEW_SQL = f"""
SELECT order_id, review_id, review_score, rdate AS review_creation_date FROM (
  SELECT order_id, review_id, review_score, rdate,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY rdate DESC NULLS FIRST, review_id DESC NULLS LAST,
                                     review_score ASC NULLS LAST) AS rn
  FROM (SELECT order_id, review_id, review_score, {_ts('review_creation_date')} AS rdate
        FROM order_reviews WHERE order_id IS NOT NULL)
) WHERE rn = 1
"""

PRIMARY_PAYMENT_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST,
                                        payment_installments ASC NULLS LAST, payment_value ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(20,2))), 0) AS DOUBLE) AS order_value,
       CAST(COALESCE(SUM(CAST(freight_value AS DECIMAL(20,2))), 0) AS DOUBLE) AS freight_value,
       CAST(COUNT(order_item_id) AS BIGINT) AS num_items,
       arg_min(product_id, order_item_id) FILTER (WHERE product_id IS NOT NULL AND order_item_id IS NOT NULL) AS product_id,
       arg_min(seller_id, order_item_id) FILTER (WHERE seller_id IS NOT NULL AND order_item_id IS NOT NULL) AS seller_id
FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id
"""

ZIP_CENTROIDS_SQL = f"""
SELECT zp AS zip_prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
FROM (SELECT {_zip('geolocation_zip_code_prefix')} AS zp, geolocation_lat, geolocation_lng FROM geolocation)
WHERE zp IS NOT NULL GROUP BY zp
"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id,
       {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts('order_approved_at')} AS order_approved_at,
       {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM market_orders
"""

NORMALIZE_ZIP_PREFIX_SQL = f"""
SELECT DISTINCT 'customer' AS role, customer_id AS entity_id, COALESCE({_zip('customer_zip_code_prefix')}, 0) AS zip_prefix
FROM customers WHERE customer_id IS NOT NULL
UNION
SELECT DISTINCT 'seller', seller_id, COALESCE({_zip('seller_zip_code_prefix')}, 0) FROM sellers WHERE seller_id IS NOT NULL
"""

CATEGORY_ENGLISH_SQL = """
SELECT p.product_id, p.product_category_name,
       CASE WHEN p.product_category_name IS NULL THEN 'nan'
            ELSE COALESCE(t.product_category_name_english, p.product_category_name) END AS product_category_english
FROM (SELECT DISTINCT product_id, product_category_name FROM products) p
LEFT JOIN (SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation
           WHERE product_category_name IS NOT NULL) t
  ON p.product_category_name = t.product_category_name
"""

ORDERS_WITH_TARGET_SQL = f"""
SELECT o.*, l.review_score, CAST(CASE WHEN l.review_score <= 2 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM (SELECT DISTINCT * FROM market_orders) o
JOIN ({LATEST_REVIEW_SQL}) l ON o.order_id = l.order_id
"""

MODELING_TABLE_SQL = f"""
WITH owt AS ({ORDERS_WITH_TARGET_SQL}),
roll AS ({ORDER_ITEM_ROLLUP_SQL}),
pay AS ({PRIMARY_PAYMENT_SQL}),
cent AS ({ZIP_CENTROIDS_SQL}),
cust AS (SELECT DISTINCT * FROM customers WHERE customer_id <> ''),
sell AS (SELECT DISTINCT * FROM sellers WHERE seller_id <> ''),
prod AS (SELECT DISTINCT * FROM products WHERE product_id <> ''),
tr AS (SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation
       WHERE product_category_name IS NOT NULL),
base AS (
  SELECT owt.order_id, owt.customer_id, owt.order_status,
         {_ts('owt.order_purchase_timestamp')} AS order_purchase_timestamp,
         {_ts('owt.order_approved_at')} AS order_approved_at,
         {_ts('owt.order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('owt.order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('owt.order_estimated_delivery_date')} AS order_estimated_delivery_date,
         owt.review_score, owt.target,
         COALESCE(roll.order_value, 0.0) AS order_value,
         COALESCE(roll.freight_value, 0.0) AS freight_value,
         CAST(COALESCE(roll.num_items, 0) AS BIGINT) AS num_items,
         COALESCE(roll.product_id, '') AS product_id,
         COALESCE(roll.seller_id, '') AS seller_id,
         COALESCE(pay.payment_type, 'unknown') AS payment_type,
         CAST(COALESCE(pay.payment_installments, 0) AS BIGINT) AS payment_installments,
         pay.payment_value
  FROM owt LEFT JOIN roll ON owt.order_id = roll.order_id LEFT JOIN pay ON owt.order_id = pay.order_id
)
SELECT base.*,
       COALESCE({_zip('cust.customer_zip_code_prefix')}, 0) AS customer_zip_code_prefix,
       cust.customer_city, cust.customer_state,
       COALESCE({_zip('sell.seller_zip_code_prefix')}, 0) AS seller_zip_code_prefix,
       sell.seller_city, sell.seller_state,
       prod.product_category_name, prod.product_weight_g, prod.product_length_cm,
       prod.product_height_cm, prod.product_width_cm,
       CASE WHEN prod.product_category_name IS NULL THEN 'nan'
            ELSE COALESCE(tr.product_category_name_english, prod.product_category_name) END AS product_category_english,
       cg.lat AS customer_lat, cg.lng AS customer_lng, sg.lat AS seller_lat, sg.lng AS seller_lng
FROM base
LEFT JOIN cust ON base.customer_id = cust.customer_id
LEFT JOIN sell ON base.seller_id = sell.seller_id
LEFT JOIN prod ON base.product_id = prod.product_id
LEFT JOIN tr ON prod.product_category_name = tr.product_category_name
LEFT JOIN cent cg ON COALESCE({_zip('cust.customer_zip_code_prefix')}, 0) = cg.zip_prefix
LEFT JOIN cent sg ON COALESCE({_zip('sell.seller_zip_code_prefix')}, 0) = sg.zip_prefix
"""


def over_modeling(select: str) -> str:
    """A statement over the modeling table, available as ``modeling``."""
    return f"WITH modeling AS ({MODELING_TABLE_SQL}) {select}"


LOW_REVIEW_RATE_SQL = over_modeling(
    "SELECT CAST(COUNT(*) AS BIGINT) AS n, CAST(COALESCE(SUM(target), 0) AS BIGINT) AS n_low, "
    "CASE WHEN COUNT(*) > 0 THEN SUM(target) / COUNT(*) END AS rate FROM modeling"
)

TARGET_DISTRIBUTION_SQL = over_modeling(
    "SELECT target, CAST(COUNT(*) AS BIGINT) AS n FROM modeling GROUP BY target ORDER BY n DESC, target ASC"
)

_SPLIT = (
    "CASE WHEN order_purchase_timestamp < TIMESTAMP '2018-07-01 00:00:00' THEN 'train' "
    "WHEN order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00' THEN 'validation' "
    "WHEN order_purchase_timestamp IS NOT NULL THEN 'test' END"
)

TIME_SPLIT_SQL = over_modeling(f"SELECT order_id, {_SPLIT} AS split FROM modeling")

ESTIMATED_DELIVERY_DAYS_SQL = over_modeling(
    "SELECT order_id, CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), "
    "CAST(order_estimated_delivery_date AS DATE)) AS BIGINT) AS estimated_delivery_days FROM modeling"
)

DELIVERY_DELAY_DAYS_SQL = over_modeling(
    "SELECT order_id, CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), "
    "CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS delivery_delay_days FROM modeling"
)

ORDER_FEATURES_SQL = over_modeling(
    "SELECT order_id, order_value, freight_value, num_items, payment_type, payment_installments FROM modeling"
)

REGION_PATTERNS_SQL = over_modeling(
    """SELECT customer_state, CAST(COUNT(*) AS BIGINT) AS n_orders, AVG(review_score) AS mean_score,
              SUM(target) / COUNT(*) AS low_rate, AVG(d) AS mean_delay_days,
              CASE WHEN COUNT(d) > 0 THEN COUNT(*) FILTER (WHERE d > 0) / COUNT(d) END AS late_share
       FROM (SELECT *, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                 CAST(order_delivered_customer_date AS DATE)) AS d FROM modeling)
       GROUP BY customer_state"""
)

SELLER_RATING_VARIANCE_SQL = over_modeling(
    """SELECT seller_id, CAST(COUNT(*) AS BIGINT) AS n_orders, CAST(COUNT(review_score) AS BIGINT) AS n_scored,
              AVG(review_score) AS mean_score,
              CASE WHEN COUNT(review_score) >= 2 THEN VAR_SAMP(review_score) END AS var_score
       FROM modeling WHERE seller_id <> '' GROUP BY seller_id"""
)

_SCORED = """scored AS (
  SELECT *, target AS label,
         CAST(round(CAST(freight_value AS DECIMAL(14,2)) / (CAST(order_value AS DECIMAL(14,2)) + CAST(freight_value AS DECIMAL(14,2))), 6) AS DOUBLE) AS score
  FROM modeling WHERE order_value + freight_value > 0)"""

_CURVE = f"""{_SCORED},
st AS (SELECT score, COUNT(*) AS n_s, SUM(label) AS pos_s FROM scored GROUP BY score),
cum AS (SELECT *, SUM(n_s) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n,
               SUM(pos_s) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
               SUM(n_s) OVER () AS tn, SUM(pos_s) OVER () AS tp FROM st)"""

PR_AUC_SQL = over_modeling(
    f""", {_CURVE}
    SELECT CAST(COALESCE(SUM(n_s), 0) AS BIGINT) AS n, CAST(COALESCE(SUM(pos_s), 0) AS BIGINT) AS n_pos,
           CASE WHEN SUM(pos_s) > 0 THEN SUM((pos_s / tp) * (cum_pos / cum_n)) END AS pr_auc FROM cum"""
).replace(") , scored AS", "), scored AS")

ROC_AUC_SQL = over_modeling(
    f""", {_CURVE}
    SELECT CAST(COALESCE(SUM(n_s), 0) AS BIGINT) AS n, CAST(COALESCE(SUM(pos_s), 0) AS BIGINT) AS n_pos,
           CASE WHEN SUM(pos_s) > 0 AND SUM(n_s) > SUM(pos_s)
                THEN SUM(pos_s * ((tn - tp) - (cum_n - cum_pos) + 0.5 * (n_s - pos_s))) / (SUM(pos_s) * (SUM(n_s) - SUM(pos_s))) END AS roc_auc
    FROM cum"""
)

_TOP = f"""{_SCORED},
ranked AS (SELECT label, row_number() OVER (ORDER BY score DESC, order_id ASC) AS rk, COUNT(*) OVER () AS n FROM scored),
kk AS (SELECT CAST(LEAST(ceil(CAST(0.10 AS DECIMAL(20,10)) * CAST(COUNT(*) AS DECIMAL(20,0))), COUNT(*)) AS BIGINT) AS k FROM scored)"""

PRECISION_AT_K_SQL = over_modeling(
    f""", {_TOP}
    SELECT kk.k, CASE WHEN kk.k > 0 THEN (SELECT COUNT(*) FROM ranked WHERE rk <= kk.k AND label = 1) / kk.k END AS precision_at_k
    FROM kk"""
)

RECALL_AT_K_SQL = over_modeling(
    f""", {_TOP}
    SELECT kk.k, CASE WHEN (SELECT COUNT(*) FROM ranked WHERE label = 1) > 0
                      THEN (SELECT COUNT(*) FROM ranked WHERE rk <= kk.k AND label = 1) / (SELECT COUNT(*) FROM ranked WHERE label = 1) END AS recall_at_k
    FROM kk"""
)

CALIBRATION_BINS_SQL = over_modeling(
    f""", {_SCORED}
    SELECT CAST(LEAST(GREATEST(floor(CAST(score AS DECIMAL(38,18)) * 10) + 1, 1), 10) AS INTEGER) AS bin,
           CAST(COUNT(*) AS BIGINT) AS n, AVG(score) AS mean_score, AVG(label) AS observed_rate
    FROM scored GROUP BY 1"""
)


def _fix(sql: str) -> str:
    # over_modeling() opens with "WITH modeling AS (...)"; the extra CTEs follow after a comma.
    return sql.replace(") , ", "), ", 1)


PR_AUC_SQL = _fix(PR_AUC_SQL)
ROC_AUC_SQL = _fix(ROC_AUC_SQL)
PRECISION_AT_K_SQL = _fix(PRECISION_AT_K_SQL)
RECALL_AT_K_SQL = _fix(RECALL_AT_K_SQL)
CALIBRATION_BINS_SQL = _fix(CALIBRATION_BINS_SQL)


# Audits and exploration. Table lists follow the jobs: the nine modeling
# inputs plus the scoring requests for repeated rows, the nine inputs for
# raw counts, and the lookup keys for the key audit.
_MODELING_INPUT_NAMES = (
    "market_orders",
    "order_reviews",
    "order_items",
    "order_payments",
    "customers",
    "sellers",
    "products",
    "category_translation",
    "geolocation",
)
_LOOKUP_KEYS = (
    ("market_orders", "order_id"),
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("category_translation", "product_category_name"),
)


def _repeats(name: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, CAST(COALESCE(SUM(c), 0) AS BIGINT) AS row_count, "
        "CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(COALESCE(SUM(c), 0) - COUNT(*) AS BIGINT) AS repeated_rows, "
        f"CAST(COALESCE(MAX(c), 1) AS BIGINT) AS max_copies FROM (SELECT *, COUNT(*) AS c FROM {name} GROUP BY ALL)"
    )


REPEATED_ROW_AUDIT_SQL = "\nUNION ALL\n".join(_repeats(n) for n in (*_MODELING_INPUT_NAMES, "score_requests"))

RAW_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{n}') AS BIGINT) AS column_count FROM {n}"
    for n in _MODELING_INPUT_NAMES
)


def _key_audit(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
  CAST(COALESCE(SUM(n_rows), 0) AS BIGINT) AS row_count,
  CAST(COALESCE(SUM(n_rows) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
  CAST(COUNT(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND n_rows > 1) AS BIGINT) AS repeated_keys,
  CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT {key} AS k, SUM(c) AS n_rows, COUNT(*) AS variants
      FROM (SELECT *, COUNT(*) AS c FROM {table} GROUP BY ALL) GROUP BY {key})"""


DIMENSION_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_key_audit(t, k) for t, k in _LOOKUP_KEYS)

_DELAY = "date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))"

DELAY_RATING_CORR_SQL = over_modeling(
    f"""SELECT CAST(COUNT(*) AS BIGINT) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS corr
FROM (SELECT CAST({_DELAY} AS DOUBLE) AS x, CAST(review_score AS DOUBLE) AS y FROM modeling)
WHERE x IS NOT NULL AND y IS NOT NULL"""
)

CATEGORY_RATING_TREND_SQL = over_modeling(
    """SELECT product_category_english, month, n, mean_score, low_rate,
  lag(month) OVER (PARTITION BY product_category_english ORDER BY month) AS prev_month,
  mean_score - lag(mean_score) OVER (PARTITION BY product_category_english ORDER BY month) AS mean_score_change
FROM (SELECT product_category_english, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(COUNT(*) AS BIGINT) AS n, AVG(CAST(review_score AS DOUBLE)) AS mean_score,
             SUM(target) / COUNT(*) AS low_rate
      FROM modeling WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL)"""
)

MODELING_BUILD_SHAPE_SQL = f"""
WITH owt AS ({ORDERS_WITH_TARGET_SQL}), modeling AS ({MODELING_TABLE_SQL})
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM owt) AS reviewed_orders,
       CAST(COUNT(*) AS BIGINT) AS final_rows,
       CAST(34 AS BIGINT) AS final_columns,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM modeling
"""


def _null_count(column: str) -> str:
    return f"SELECT '{column}' AS column_name, CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_count FROM modeling"


_MODELING_COLUMN_NAMES = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "review_score", "target", "order_value", "freight_value", "num_items", "product_id", "seller_id",
    "payment_type", "payment_installments", "payment_value", "customer_zip_code_prefix", "customer_city",
    "customer_state", "seller_zip_code_prefix", "seller_city", "seller_state", "product_category_name",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_category_english", "customer_lat", "customer_lng", "seller_lat", "seller_lng",
)

NULL_PROFILE_SQL = over_modeling(
    "SELECT column_name, null_count FROM (\n"
    + "\nUNION ALL\n".join(_null_count(c) for c in _MODELING_COLUMN_NAMES)
    + "\n) WHERE null_count > 0"
)


# Seller history as of each modeling row's purchase time, by direct joins of
# every probe with all of its seller's orders (quadratic per seller, which
# is fine for a test oracle on small tables).
_SELLER_FACTS = f"""
so AS (SELECT DISTINCT i.order_id, i.seller_id FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
       WHERE i.seller_id IS NOT NULL AND i.seller_id <> ''),
ot AS (SELECT DISTINCT order_id, {_ts('order_purchase_timestamp')} AS purchase,
              {_ts('order_delivered_customer_date')} AS delivered, {_ts('order_estimated_delivery_date')} AS estimated
       FROM market_orders),
sot AS (SELECT so.seller_id, ot.order_id, ot.purchase, ot.delivered, ot.estimated FROM so JOIN ot ON so.order_id = ot.order_id),
probes AS (SELECT order_id AS pid, seller_id, order_purchase_timestamp AS cutoff FROM modeling),
valid AS (SELECT * FROM probes WHERE seller_id <> '' AND cutoff IS NOT NULL)"""

SELLER_ORDER_VOLUME_SQL = over_modeling(
    f""", {_SELLER_FACTS},
vol AS (SELECT v.pid, COUNT(DISTINCT s.order_id) AS n FROM valid v JOIN sot s ON s.seller_id = v.seller_id
        WHERE s.purchase < v.cutoff GROUP BY v.pid)
SELECT p.pid AS order_id, CAST(COALESCE(vol.n, 0) AS BIGINT) AS seller_order_volume
FROM probes p LEFT JOIN vol ON p.pid = vol.pid"""
)

SELLER_AVG_RATING_SQL = over_modeling(
    f""", {_SELLER_FACTS},
rv AS (SELECT order_id, review_id, review_score AS score, {_ts('review_creation_date')} AS rdate
       FROM order_reviews WHERE order_id IS NOT NULL AND review_score IS NOT NULL),
cand AS (SELECT v.pid, s.order_id, rv.score,
                row_number() OVER (PARTITION BY v.pid, s.order_id
                                   ORDER BY rv.rdate DESC, rv.review_id DESC, rv.score ASC) AS rn
         FROM valid v JOIN sot s ON s.seller_id = v.seller_id JOIN rv ON rv.order_id = s.order_id
         WHERE rv.rdate < v.cutoff),
rating AS (SELECT pid, AVG(CAST(score AS DOUBLE)) AS r FROM cand WHERE rn = 1 GROUP BY pid)
SELECT p.pid AS order_id, rating.r AS seller_avg_rating FROM probes p LEFT JOIN rating ON p.pid = rating.pid"""
)

SELLER_LATE_DELIVERY_RATE_SQL = over_modeling(
    f""", {_SELLER_FACTS},
done AS (SELECT DISTINCT v.pid, s.order_id, s.delivered, s.estimated FROM valid v JOIN sot s ON s.seller_id = v.seller_id
         WHERE s.delivered < v.cutoff AND s.estimated IS NOT NULL),
rate AS (SELECT pid, SUM(CASE WHEN CAST(delivered AS DATE) > CAST(estimated AS DATE) THEN 1 ELSE 0 END) / COUNT(*) AS r
         FROM done GROUP BY pid)
SELECT p.pid AS order_id, rate.r AS seller_late_delivery_rate FROM probes p LEFT JOIN rate ON p.pid = rate.pid"""
)

SELLER_TENURE_DAYS_SQL = over_modeling(
    f""", {_SELLER_FACTS},
first AS (SELECT v.pid, v.cutoff, MIN(s.purchase) AS f FROM valid v JOIN sot s ON s.seller_id = v.seller_id
          WHERE s.purchase < v.cutoff GROUP BY v.pid, v.cutoff)
SELECT p.pid AS order_id, CAST(date_diff('day', CAST(first.f AS DATE), CAST(first.cutoff AS DATE)) AS BIGINT) AS seller_tenure_days
FROM probes p LEFT JOIN first ON p.pid = first.pid"""
)


# Ranking metrics within groups of the freight-share scored set.
_VALUE_BUCKET = (
    "CASE WHEN order_value < 50 THEN '0-50' WHEN order_value < 100 THEN '50-100' WHEN order_value < 250 THEN '100-250' "
    "WHEN order_value < 500 THEN '250-500' WHEN order_value IS NOT NULL THEN '500+' END"
)


def _k(n: str, fraction: str) -> str:
    return f"LEAST(CAST(ceil(CAST({fraction} AS DECIMAL(20,10)) * CAST({n} AS DECIMAL(20,0))) AS BIGINT), CAST({n} AS BIGINT))"


def _errors_by(group_expr: str, alias: str, prelude: str = "", source: str = "modeling") -> str:
    scored = _SCORED.replace("FROM modeling WHERE", f"FROM {source} WHERE")
    return _fix(
        over_modeling(
            f""", {prelude}{scored},
grouped AS (SELECT *, {group_expr} AS g FROM scored),
st AS (SELECT g, score, COUNT(*) AS n_s, SUM(label) AS pos_s FROM grouped GROUP BY g, score),
cum AS (SELECT *, SUM(n_s) OVER (PARTITION BY g ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n,
               SUM(pos_s) OVER (PARTITION BY g ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
               SUM(n_s) OVER (PARTITION BY g) AS tn, SUM(pos_s) OVER (PARTITION BY g) AS tp FROM st),
curve AS (SELECT g, CAST(SUM(n_s) AS BIGINT) AS n, CAST(SUM(pos_s) AS BIGINT) AS n_pos,
                 CASE WHEN SUM(pos_s) > 0 THEN SUM((pos_s / tp) * (cum_pos / cum_n)) END AS pr_auc,
                 CASE WHEN SUM(pos_s) > 0 AND SUM(n_s) > SUM(pos_s)
                      THEN SUM(pos_s * ((tn - tp) - (cum_n - cum_pos) + 0.5 * (n_s - pos_s))) / (SUM(pos_s) * (SUM(n_s) - SUM(pos_s))) END AS roc_auc
          FROM cum GROUP BY g),
ranked AS (SELECT g, label, row_number() OVER (PARTITION BY g ORDER BY score DESC, order_id ASC) AS rk,
                  COUNT(*) OVER (PARTITION BY g) AS gn FROM grouped),
top AS (SELECT g, {_k('gn', '0.10')} AS k, SUM(CASE WHEN rk <= {_k('gn', '0.10')} AND label = 1 THEN 1 ELSE 0 END) AS hits,
               SUM(label) AS pos FROM ranked GROUP BY g, gn)
SELECT curve.g AS {alias}, n, n_pos, pr_auc, roc_auc,
       CASE WHEN k > 0 THEN hits / k END AS precision_at_10, CASE WHEN pos > 0 THEN hits / pos END AS recall_at_10
FROM curve JOIN top ON curve.g IS NOT DISTINCT FROM top.g"""
        )
    )


ERRORS_BY_CATEGORY_SQL = _errors_by("product_category_english", "product_category_english")
ERRORS_BY_REGION_SQL = _errors_by("customer_state", "customer_state")
ERRORS_BY_VALUE_BUCKET_SQL = _errors_by(_VALUE_BUCKET, "value_bucket")

INTERVENTION_CAPTURE_SQL = _fix(
    over_modeling(
        f""", {_SCORED},
ranked AS (SELECT review_score, label, row_number() OVER (ORDER BY score DESC, order_id ASC) AS rk, COUNT(*) OVER () AS n FROM scored),
deciles AS (SELECT d FROM range(1, 11) t(d)),
total AS (SELECT COUNT(*) AS n, SUM(CASE WHEN review_score = 1 THEN 1 ELSE 0 END) AS ones, SUM(label) AS lows FROM scored)
SELECT CAST(d AS INTEGER) AS decile, d / 10 AS fraction, {_k('total.n', 'd / 10')} AS k,
       CASE WHEN total.ones > 0 THEN (SELECT COUNT(*) FROM ranked WHERE rk <= {_k('total.n', 'd / 10')} AND review_score = 1) / total.ones END AS capture_one_star,
       CASE WHEN total.lows > 0 THEN (SELECT COUNT(*) FROM ranked WHERE rk <= {_k('total.n', 'd / 10')} AND label = 1) / total.lows END AS capture_low
FROM deciles, total"""
    )
)

COST_THRESHOLD_SQL = _fix(
    over_modeling(
        f""", {_CURVE}
SELECT score AS threshold, CAST(cum_n AS BIGINT) AS flagged, CAST(cum_pos AS BIGINT) AS true_positives,
       4.0 * cum_pos - 1.0 * cum_n AS net_benefit
FROM cum ORDER BY net_benefit DESC, threshold DESC LIMIT 1"""
    )
)


# Seller experience segments from the as-of order volume of each row.
_SEGMENT = (
    "CASE WHEN seller_order_volume = 0 THEN 'cold_start' WHEN seller_order_volume < 10 THEN '1-9' "
    "WHEN seller_order_volume < 100 THEN '10-99' WHEN seller_order_volume IS NOT NULL THEN '100+' END"
)

ERRORS_BY_SELLER_SEGMENT_SQL = _errors_by(
    _SEGMENT,
    "segment",
    prelude=f"""{_SELLER_FACTS},
vol AS (SELECT v.pid, COUNT(DISTINCT s.order_id) AS n FROM valid v JOIN sot s ON s.seller_id = v.seller_id
        WHERE s.purchase < v.cutoff GROUP BY v.pid),
with_volume AS (SELECT m.*, COALESCE(vol.n, 0) AS seller_order_volume FROM modeling m LEFT JOIN vol ON m.order_id = vol.pid),
""",
    source="with_volume",
)

METRICS_SUMMARY_SQL = _fix(
    over_modeling(
        f""", {_CURVE},
curve AS (SELECT CAST(COALESCE(SUM(n_s), 0) AS BIGINT) AS n, CAST(COALESCE(SUM(pos_s), 0) AS BIGINT) AS n_pos,
                 CASE WHEN SUM(pos_s) > 0 AND SUM(n_s) > SUM(pos_s)
                      THEN SUM(pos_s * ((tn - tp) - (cum_n - cum_pos) + 0.5 * (n_s - pos_s))) / (SUM(pos_s) * (SUM(n_s) - SUM(pos_s))) END AS roc_auc,
                 CASE WHEN SUM(pos_s) > 0 THEN SUM((pos_s / tp) * (cum_pos / cum_n)) END AS pr_auc
          FROM cum),
ranked AS (SELECT label, row_number() OVER (ORDER BY score DESC, order_id ASC) AS rk FROM scored),
kk AS (SELECT {_k('COUNT(*)', '0.10')} AS k, SUM(label) AS pos, AVG((score - label) * (score - label)) AS brier FROM scored),
hits AS (SELECT COUNT(*) AS h FROM ranked, kk WHERE rk <= kk.k AND label = 1)
SELECT curve.n, curve.n_pos, curve.roc_auc, curve.pr_auc,
       CASE WHEN kk.k > 0 THEN hits.h / kk.k END AS precision_at_10,
       CASE WHEN kk.pos > 0 THEN hits.h / kk.pos END AS recall_at_10,
       kk.brier
FROM curve, kk, hits"""
    )
)

PRODUCT_FEATURES_SQL = _fix(
    over_modeling(
        """, firsts AS (
  SELECT order_id, arg_min(price, order_item_id) AS product_price
  FROM (SELECT DISTINCT * FROM order_items)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id)
SELECT m.order_id, m.product_category_english AS product_category, m.product_weight_g, f.product_price
FROM modeling m LEFT JOIN firsts f ON m.order_id = f.order_id"""
    )
)

# The clamp uses CASE: LEAST and GREATEST skip a NULL argument.
SELLER_CUSTOMER_DISTANCE_SQL = over_modeling(
    """SELECT order_id, 2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 WHEN a < 0 THEN 0.0 ELSE a END)) AS distance_km
FROM (SELECT order_id,
             pow(sin((radians(seller_lat) - radians(customer_lat)) / 2), 2)
             + cos(radians(customer_lat)) * cos(radians(seller_lat))
               * pow(sin((radians(seller_lng) - radians(customer_lng)) / 2), 2) AS a
      FROM modeling)"""
)


def _time_quality(table: str, column: str) -> str:
    parsed = _ts(column)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS n_null,
       CAST(COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {parsed} IS NULL) AS BIGINT) AS n_unreadable,
       CAST(COUNT(*) FILTER (WHERE {parsed} IS NOT NULL AND substr(trim({column}), 11, 1) = 'T') AS BIGINT) AS n_t_form,
       MIN({parsed}) AS min_time, MAX({parsed}) AS max_time
FROM {table}"""


_TIME_TEXT = (
    ("market_orders", "order_purchase_timestamp"),
    ("market_orders", "order_approved_at"),
    ("market_orders", "order_delivered_carrier_date"),
    ("market_orders", "order_delivered_customer_date"),
    ("market_orders", "order_estimated_delivery_date"),
    ("order_items", "shipping_limit_date"),
    ("order_reviews", "review_creation_date"),
    ("order_reviews", "review_answer_timestamp"),
)

TIMESTAMP_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_time_quality(t, c) for t, c in _TIME_TEXT)

ORPHAN_ROWS_AUDIT_SQL = """
WITH od AS (SELECT DISTINCT * FROM market_orders), it AS (SELECT DISTINCT * FROM order_items),
pa AS (SELECT DISTINCT * FROM order_payments), re AS (SELECT DISTINCT * FROM order_reviews),
pr AS (SELECT DISTINCT * FROM products)
SELECT 'items_unknown_order' AS "check", CAST(COUNT(*) AS BIGINT) AS n FROM it
  WHERE NOT EXISTS (SELECT 1 FROM od WHERE od.order_id = it.order_id)
UNION ALL SELECT 'payments_unknown_order', COUNT(*) FROM pa WHERE NOT EXISTS (SELECT 1 FROM od WHERE od.order_id = pa.order_id)
UNION ALL SELECT 'reviews_unknown_order', COUNT(*) FROM re WHERE NOT EXISTS (SELECT 1 FROM od WHERE od.order_id = re.order_id)
UNION ALL SELECT 'orders_without_items', COUNT(*) FROM od WHERE NOT EXISTS (SELECT 1 FROM it WHERE it.order_id = od.order_id)
UNION ALL SELECT 'orders_without_payments', COUNT(*) FROM od WHERE NOT EXISTS (SELECT 1 FROM pa WHERE pa.order_id = od.order_id)
UNION ALL SELECT 'orders_without_reviews', COUNT(*) FROM od WHERE NOT EXISTS (SELECT 1 FROM re WHERE re.order_id = od.order_id)
UNION ALL SELECT 'orders_unknown_customer', COUNT(*) FROM od
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = od.customer_id)
UNION ALL SELECT 'items_unknown_seller', COUNT(*) FROM it
  WHERE it.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = it.seller_id)
UNION ALL SELECT 'items_unknown_product', COUNT(*) FROM it
  WHERE it.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = it.product_id)
UNION ALL SELECT 'products_untranslated_category', COUNT(*) FROM pr
  WHERE pr.product_category_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = pr.product_category_name)
"""

CATEGORY_LABEL_INDEX_SQL = _fix(
    over_modeling(
        f""", counts AS (
  SELECT product_category_english AS c, COUNT(*) AS n FROM modeling WHERE {_SPLIT} = 'train' GROUP BY 1),
idx AS (SELECT c, row_number() OVER (ORDER BY n DESC, c ASC) - 1 AS i FROM counts WHERE c IS NOT NULL),
k AS (SELECT COUNT(*) AS k FROM idx)
SELECT m.order_id, m.product_category_english, CAST(COALESCE(idx.i, k.k) AS BIGINT) AS category_index
FROM modeling m LEFT JOIN idx ON m.product_category_english = idx.c, k"""
    )
)

# Arm by the parity of the first 8 hex digits of the person id's MD5.
AB_READOUT_SQL = _fix(
    over_modeling(
        """, units AS (
  SELECT customer_id, MIN(customer_unique_id) AS u FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
armed AS (
  SELECT m.target, CASE WHEN CAST(('0x' || substr(md5(units.u), 1, 8)) AS BIGINT) % 2 = 1 THEN 'treatment' ELSE 'control' END AS arm
  FROM modeling m JOIN units ON m.customer_id = units.customer_id WHERE units.u IS NOT NULL),
agg AS (
  SELECT COUNT(*) FILTER (WHERE arm = 'control') AS nc, COUNT(*) FILTER (WHERE arm = 'treatment') AS nt,
         SUM(target) FILTER (WHERE arm = 'control') AS pc, SUM(target) FILTER (WHERE arm = 'treatment') AS pt FROM armed),
r AS (
  SELECT *, CASE WHEN nc > 0 THEN pc / nc END AS rc, CASE WHEN nt > 0 THEN pt / nt END AS rt,
         (COALESCE(pc, 0) + COALESCE(pt, 0)) / (nc + nt) AS p FROM agg)
SELECT CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_treatment, rc AS rate_control, rt AS rate_treatment,
       CASE WHEN nc > 0 AND nt > 0 THEN rt - rc END AS diff,
       CASE WHEN nc > 0 AND nt > 0 AND p * (1 - p) * (1.0 / nt + 1.0 / nc) > 0
            THEN (rt - rc) / sqrt(p * (1 - p) * (1.0 / nt + 1.0 / nc)) END AS z
FROM r"""
    )
)

_PSI_FEATURES = ("order_value", "freight_value", "num_items", "payment_installments", "estimated_delivery_days")

FEATURE_DRIFT_PSI_SQL = _fix(
    over_modeling(
        f""", sp AS (
  SELECT *, {_SPLIT} AS split,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS estimated_delivery_days
  FROM modeling),
vals AS ({" UNION ALL ".join(f"SELECT split, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM sp" for f in _PSI_FEATURES)}),
base AS (SELECT feature, value FROM vals WHERE split = 'train'),
cur AS (SELECT feature, value FROM vals WHERE split = 'test'),
cnt AS (SELECT feature, value, COUNT(*) AS c FROM base WHERE value IS NOT NULL GROUP BY feature, value),
cum AS (SELECT feature, value,
               SUM(c) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               SUM(c) OVER (PARTITION BY feature) AS n FROM cnt),
edges AS (SELECT DISTINCT feature, edge FROM (
  SELECT feature, j, MIN(value) AS edge FROM cum, range(1, 10) t(j) WHERE cum * 10 >= j * n GROUP BY feature, j)),
bb AS (SELECT b.feature, CASE WHEN b.value IS NULL THEN -1
                              ELSE (SELECT COUNT(*) FROM edges e WHERE e.feature = b.feature AND b.value > e.edge) END AS bin FROM base b),
bc AS (SELECT c.feature, CASE WHEN c.value IS NULL THEN -1
                              ELSE (SELECT COUNT(*) FROM edges e WHERE e.feature = c.feature AND c.value > e.edge) END AS bin FROM cur c),
nb AS (SELECT feature, bin, COUNT(*) AS k FROM bb GROUP BY ALL),
nc AS (SELECT feature, bin, COUNT(*) AS k FROM bc GROUP BY ALL),
tb AS (SELECT feature, COUNT(*) AS n FROM base GROUP BY feature),
tc AS (SELECT feature, COUNT(*) AS n FROM cur GROUP BY feature),
bins AS (SELECT COALESCE(nb.feature, nc.feature) AS feature, COALESCE(nb.k, 0) AS kb, COALESCE(nc.k, 0) AS kc
         FROM nb FULL JOIN nc ON nb.feature = nc.feature AND nb.bin = nc.bin),
shares AS (SELECT bins.feature, GREATEST(kb / tb.n, 0.0001) AS p, GREATEST(kc / tc.n, 0.0001) AS q
           FROM bins LEFT JOIN tb ON bins.feature = tb.feature LEFT JOIN tc ON bins.feature = tc.feature),
psi AS (SELECT feature, SUM((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature),
names AS (SELECT * FROM (VALUES {", ".join(f"('{f}')" for f in _PSI_FEATURES)}) t(feature))
SELECT names.feature, CAST(COALESCE(tb.n, 0) AS BIGINT) AS n_base, CAST(COALESCE(tc.n, 0) AS BIGINT) AS n_current, psi.psi
FROM names LEFT JOIN tb ON names.feature = tb.feature LEFT JOIN tc ON names.feature = tc.feature
LEFT JOIN psi ON names.feature = psi.feature"""
    )
)

REPURCHASE_AFTER_REVIEW_SQL = f"""
WITH bought AS (
  SELECT DISTINCT order_id, customer_id, {_ts('order_purchase_timestamp')} AS bought
  FROM market_orders WHERE {_ts('order_purchase_timestamp')} IS NOT NULL
), mine AS (
  SELECT DISTINCT customer_unique_id AS person, order_id, bought
  FROM bought JOIN customers USING (customer_id) WHERE customer_unique_id IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER w AS n, first_value(bought) OVER w AS since
  FROM mine WINDOW w AS (PARTITION BY person ORDER BY bought, order_id)
), people AS (
  SELECT person, any_value(order_id) FILTER (n = 1) AS order_id, any_value(since) AS since,
         bool_or(n > 1 AND bought > since AND bought <= since + INTERVAL 180 DAY) AS returned
  FROM numbered GROUP BY person
)
SELECT CASE WHEN review_score <= 2 THEN 'low' WHEN review_score > 2 THEN 'better' ELSE 'none' END AS first_review,
       count(*) AS n_customers, count(*) FILTER (returned) AS n_returned, count(*) FILTER (returned) / count(*) AS return_rate
FROM people LEFT JOIN ({LATEST_REVIEW_SQL}) USING (order_id)
WHERE since <= (SELECT max(bought) - INTERVAL 180 DAY FROM bought)
GROUP BY 1
"""

SELLER_DELAY_CAUSES_SQL = f"""
WITH times AS (
  SELECT DISTINCT order_id, {_ts('order_delivered_customer_date')} AS delivered, {_ts('order_estimated_delivery_date')} AS estimated,
         {_ts('order_delivered_carrier_date')} AS handed_over
  FROM market_orders
), limits AS (SELECT order_id, max({_ts('shipping_limit_date')}) AS dispatch_limit FROM order_items GROUP BY order_id),
judged AS (
  SELECT seller_id, review_score, delivered::DATE > estimated::DATE AS late, handed_over > dispatch_limit AS by_seller
  FROM times JOIN ({ORDER_ITEM_ROLLUP_SQL}) USING (order_id) JOIN limits USING (order_id) LEFT JOIN ({LATEST_REVIEW_SQL}) USING (order_id)
  WHERE delivered IS NOT NULL AND estimated IS NOT NULL AND seller_id <> ''
)
SELECT seller_id, count(*) AS n_delivered, count(*) FILTER (late) AS n_late, count(*) FILTER (late AND by_seller) AS n_late_dispatch,
       count(*) FILTER (late AND NOT by_seller) AS n_late_carriage, count(*) FILTER (late AND by_seller IS NULL) AS n_unknown,
       count(*) FILTER (late AND review_score <= 2) AS n_late_low
FROM judged GROUP BY seller_id
"""

REVIEW_COMPLAINT_TERMS_SQL = f"""
WITH texts AS (
  SELECT DISTINCT order_id, review_id, review_score <= 2 AS low,
         regexp_extract_all(lower(unnest([review_comment_title, review_comment_message])), '[\\pL\\p{{Nd}}][\\pL\\p{{Nd}}\\pM]*') AS words
  FROM ({LATEST_REVIEW_SQL}) JOIN order_reviews USING (order_id, review_id, review_score) WHERE review_score IS NOT NULL
), terms AS (
  SELECT order_id, low, unnest(words) AS term FROM texts
  UNION SELECT order_id, low, unnest([words[i] || ' ' || words[i + 1] for i in range(1, len(words))]) FROM texts
), usual AS (SELECT count(DISTINCT order_id) FILTER (low) / count(DISTINCT order_id) AS share FROM texts WHERE len(words) > 0)
SELECT term, count(*) FILTER (low) AS n_low, count(*) FILTER (NOT low) AS n_better, avg(low::INT) AS low_rate,
       CASE WHEN any_value(share) > 0 THEN avg(low::INT) / any_value(share) END AS lift
FROM terms, usual GROUP BY term
"""

LOW_REVIEW_FOCUS_AREAS_SQL = _fix(
    over_modeling(
        f""", {_SELLER_FACTS},
vol AS (SELECT v.pid, COUNT(DISTINCT s.order_id) AS n FROM valid v JOIN sot s ON s.seller_id = v.seller_id WHERE s.purchase < v.cutoff GROUP BY v.pid),
with_volume AS (SELECT m.*, COALESCE(vol.n, 0) AS seller_order_volume FROM modeling m LEFT JOIN vol ON m.order_id = vol.pid),
banded AS (SELECT customer_state, product_category_english, {_SEGMENT} AS segment, {_VALUE_BUCKET} AS value_bucket, target FROM with_volume)
SELECT concat_ws('+', CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(product_category_english) = 0 THEN 'product_category_english' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(value_bucket) = 0 THEN 'value_bucket' END) AS grouped_by,
       customer_state, product_category_english, segment, value_bucket, count(*) AS n_orders, CAST(sum(target) AS BIGINT) AS n_low,
       avg(target) AS low_rate, count(*) * (SELECT avg(target) FROM banded) AS expected_low
FROM banded GROUP BY CUBE (customer_state, product_category_english, segment, value_bucket)"""
    )
)
