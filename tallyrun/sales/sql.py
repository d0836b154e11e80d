"""DuckDB SQL reference implementations of the sales queries, used for expected results in tests."""

COLUMNS = (
    "user_id, product_id, quantity, price, discount, category, payment_method, region"
)


def build_transaction_ctes(source: str = "shop_transactions") -> str:
    """Build CTEs for the complete rows of ``source`` with features, and their discounted subset."""
    return f"""
featured AS (
    SELECT *,
        round(price::VARCHAR::DECIMAL(38, 6) * quantity * (1 - discount::DECIMAL(12, 6)), 2)
            AS revenue,
        CASE WHEN price < 50 THEN 'low' WHEN price < 300 THEN 'mid' ELSE 'high' END AS price_bucket
    FROM {source}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        AND isfinite(price) AND isfinite(discount)
        AND category <> '' AND payment_method <> '' AND region <> ''
),
kept AS (SELECT * FROM featured WHERE discount > 0.1)"""


TRANSACTIONS_CTE = build_transaction_ctes()

RANKED_CTE = f"""{TRANSACTIONS_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rank_in_cat FROM kept
)"""

MEASURES = """count(*) AS tx_count, sum(revenue)::DOUBLE AS total_revenue,
    avg(discount) AS avg_discount, avg(quantity) AS avg_quantity"""

TRANSACTION_FEATURES = f"""
WITH {TRANSACTIONS_CTE}
SELECT {COLUMNS}, revenue::DOUBLE AS revenue, price_bucket FROM featured
"""

ENRICHED_TRANSACTIONS = f"""
WITH {TRANSACTIONS_CTE}
SELECT {COLUMNS}, revenue::DOUBLE AS revenue, price_bucket, vertical, tier
FROM kept LEFT JOIN category_meta USING (category)
"""

REVENUE_REPORT = f"""
WITH {TRANSACTIONS_CTE}
SELECT category, region, tier, {MEASURES}
FROM kept LEFT JOIN category_meta USING (category)
GROUP BY category, region, tier
"""

REVENUE_SUBTOTALS = f"""
WITH {TRANSACTIONS_CTE},
members AS (
    SELECT revenue, discount, quantity,
        unnest(['category', 'vertical', 'tier', 'region', 'all']) AS dimension,
        unnest([category, vertical, tier, region, 'all']) AS name
    FROM kept LEFT JOIN category_meta USING (category)
)
SELECT dimension, coalesce(name, '(unlisted)') AS member, {MEASURES}
FROM members
GROUP BY 1, 2
"""

PRICE_BUCKET_MATRIX = f"""
WITH {TRANSACTIONS_CTE}
SELECT category, region, vertical,
    count(*) FILTER (price < 50) AS low_count,
    count(*) FILTER (price >= 50 AND price < 300) AS mid_count,
    count(*) FILTER (price >= 300) AS high_count,
    coalesce(sum(revenue) FILTER (price < 50), 0)::DOUBLE AS low_revenue,
    coalesce(sum(revenue) FILTER (price >= 50 AND price < 300), 0)::DOUBLE AS mid_revenue,
    coalesce(sum(revenue) FILTER (price >= 300), 0)::DOUBLE AS high_revenue
FROM kept LEFT JOIN category_meta USING (category)
GROUP BY category, region, vertical
"""

PAYMENT_MIX = f"""
WITH {TRANSACTIONS_CTE}
SELECT region, price_bucket, payment_method,
    count(*) AS tx_count,
    sum(revenue)::DOUBLE AS total_revenue,
    count(*) / sum(count(*)) OVER segment AS tx_share,
    sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER segment, 0)::DOUBLE AS revenue_share
FROM kept
GROUP BY region, price_bucket, payment_method
WINDOW segment AS (PARTITION BY region, price_bucket)
"""

DISCOUNT_THRESHOLD_SWEEP = f"""
WITH {TRANSACTIONS_CTE},
tried AS (
    SELECT *, discount::DECIMAL(12, 3) * 100 > threshold_pct AS passes
    FROM (SELECT *, unnest(range(0, 51, 5))::INTEGER AS threshold_pct FROM featured)
)
SELECT category, threshold_pct,
    count(*) FILTER (passes) AS tx_count,
    coalesce(sum(revenue) FILTER (passes), 0)::DOUBLE AS total_revenue,
    count(*) FILTER (passes) / count(*) AS kept_share
FROM tried
GROUP BY category, threshold_pct
"""

CATEGORY_REVENUE_RANK = f"""
WITH {RANKED_CTE}
SELECT {COLUMNS}, revenue::DOUBLE AS revenue, rank_in_cat FROM ranked
"""

TOP_THREE_PER_CATEGORY = f"""
WITH {RANKED_CTE}
SELECT {COLUMNS}, revenue::DOUBLE AS revenue, price_bucket, rank_in_cat::INTEGER AS rank_in_cat
FROM ranked
WHERE rank_in_cat <= 3
"""

TOP_PRODUCTS_PER_MARKET = f"""
WITH {TRANSACTIONS_CTE}
SELECT category, region, product_id,
    rank() OVER (PARTITION BY category, region ORDER BY sum(revenue) DESC)::INTEGER AS revenue_rank,
    sum(revenue)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS units,
    count(*) AS tx_count
FROM kept
GROUP BY category, region, product_id
QUALIFY revenue_rank <= 3
"""

PRODUCT_REVENUE_CURVE = f"""
WITH {TRANSACTIONS_CTE},
products AS (SELECT product_id, sum(revenue) AS revenue FROM kept GROUP BY product_id)
SELECT product_id,
    row_number() OVER downwards AS place,
    revenue::DOUBLE AS total_revenue,
    (sum(revenue) OVER downwards)::DOUBLE AS running_revenue,
    running_revenue / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share
FROM products
WINDOW downwards AS (ORDER BY revenue DESC, product_id)
"""

USER_SPEND_PROFILE = f"""
WITH {TRANSACTIONS_CTE},
favourites AS (
    SELECT user_id, category AS top_category
    FROM kept
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(revenue) DESC, category) = 1
)
SELECT user_id,
    count(*) AS tx_count,
    sum(revenue)::DOUBLE AS total_revenue,
    avg(discount) AS avg_discount,
    count(DISTINCT product_id) AS n_products,
    top_category,
    rank() OVER (ORDER BY sum(revenue) DESC) AS spend_rank
FROM kept JOIN favourites USING (user_id)
GROUP BY user_id, top_category
"""

DISCOUNT_LIFT_BY_PRODUCT = f"""
WITH {TRANSACTIONS_CTE}
SELECT product_id,
    count(*) FILTER (discount > 0.1) AS deal_count,
    count(*) FILTER (discount <= 0.1) AS regular_count,
    avg(quantity) FILTER (discount > 0.1)
        / nullif(avg(quantity) FILTER (discount <= 0.1), 0) AS quantity_lift,
    avg(revenue) FILTER (discount > 0.1)
        / nullif(avg(revenue) FILTER (discount <= 0.1), 0) AS revenue_lift
FROM featured
GROUP BY product_id
HAVING deal_count > 0
"""

CO_PURCHASED_PRODUCTS = f"""
WITH {TRANSACTIONS_CTE},
bought AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM featured)
)
SELECT own.product_id, other.product_id AS other_product_id,
    row_number() OVER (
        PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id
    )::INTEGER AS place,
    count(*) AS shared_buyers,
    count(*) / own.buyers AS buyer_share
FROM bought own
JOIN bought other ON own.user_id = other.user_id AND own.product_id <> other.product_id
GROUP BY own.product_id, own.buyers, other.product_id
HAVING count(*) >= 2
QUALIFY place <= 3
"""

LOAD_QUALITY_COUNTERS = f"""
WITH names AS (SELECT string_split('{COLUMNS}', ', ') AS names),
faults AS (
    SELECT
        [user_id IS NULL, product_id IS NULL, quantity IS NULL, price IS NULL, discount IS NULL,
            category IS NULL, payment_method IS NULL, region IS NULL] AS nulls,
        [false, false, false, NOT isfinite(price), NOT isfinite(discount),
            category = '', payment_method = '', region = ''] AS unusable,
        len(list_filter(nulls || unusable, lambda fault: fault)) AS n_missing
    FROM shop_transactions
)
SELECT column_name,
    count(n_missing) AS total_rows,
    count(*) FILTER (nulls[place]) AS null_rows,
    count(*) FILTER (unusable[place]) AS unusable_rows,
    count(*) FILTER ((nulls[place] OR unusable[place]) AND n_missing = 1) AS sole_cause_rows,
    count(*) FILTER (n_missing = 0) AS complete_rows
FROM (SELECT unnest(names) AS column_name, unnest(range(1, 9)) AS place FROM names)
LEFT JOIN faults ON true
GROUP BY column_name
"""

STEP_ROW_COUNTS = f"""
WITH {RANKED_CTE},
joined AS (SELECT * FROM kept LEFT JOIN category_meta USING (category)),
markets AS (SELECT DISTINCT category, region, tier FROM joined)
SELECT '1_load' AS step, count(*) AS row_count FROM shop_transactions
UNION ALL SELECT '2_features', count(*) FROM featured
UNION ALL SELECT '3_filter', count(*) FROM kept
UNION ALL SELECT '4_join', count(*) FROM joined
UNION ALL SELECT '5_groupby', count(*) FROM markets
UNION ALL SELECT '6_window_rank', count(*) FROM ranked WHERE rank_in_cat <= 3
UNION ALL SELECT '7_write', count(*) FROM markets
"""

TRANSACTION_DOMAIN_CHECK = f"""
WITH {TRANSACTIONS_CTE}
SELECT {COLUMNS},
    concat_ws(',',
        CASE WHEN quantity NOT BETWEEN 1 AND 20 THEN 'quantity' END,
        CASE WHEN discount NOT BETWEEN 0 AND 0.5 THEN 'discount' END,
        CASE WHEN price_lo IS NULL THEN 'category' END,
        CASE WHEN price NOT BETWEEN price_lo AND price_hi THEN 'price' END) AS faults
FROM featured LEFT JOIN price_ranges USING (category)
WHERE faults <> ''
"""

UNMATCHED_CATEGORIES = f"""
WITH {TRANSACTIONS_CTE}
SELECT category,
    count(*) AS tx_count,
    sum(revenue)::DOUBLE AS total_revenue,
    count(*) / (SELECT count(*) FROM kept) AS tx_share,
    (SELECT min(listed.category) FROM category_meta listed
        WHERE lower(trim(listed.category, ' ')) = lower(trim(kept.category, ' ')))
        AS likely_category
FROM kept ANTI JOIN category_meta USING (category)
GROUP BY category
"""

KEY_SKEW_PROFILE = f"""
WITH {TRANSACTIONS_CTE},
key_values AS (
    SELECT unnest(['user_id', 'product_id', 'category', 'payment_method', 'region']) AS column_name,
        unnest([user_id, product_id]) AS id,
        unnest([user_id::VARCHAR, product_id::VARCHAR, category, payment_method, region]) AS text
    FROM kept
),
shares AS (
    SELECT column_name, id, text, count(*) AS n, n / (SELECT count(*) FROM kept) AS share
    FROM key_values
    GROUP BY column_name, id, text
)
SELECT column_name,
    count(*) AS distinct_values,
    first(text ORDER BY n DESC, id, text) AS top_value,
    max(n) AS top_rows,
    max(share) AS top_share,
    1 / sum(share * share) AS effective_values
FROM shares
GROUP BY column_name
"""

REVENUE_ROUNDING_DRIFT = f"""
WITH {TRANSACTIONS_CTE},
both_ways AS (
    SELECT category, revenue,
        (price * quantity * (1 - discount))::VARCHAR::DECIMAL(30, 2) AS float_revenue
    FROM kept
)
SELECT category,
    count(*) AS tx_count,
    count(*) FILTER (revenue <> float_revenue) AS differing_rows,
    TRY_CAST(sum(revenue) * 100 AS BIGINT) AS exact_cents,
    TRY_CAST(sum(float_revenue) * 100 AS BIGINT) AS float_cents,
    (sum(float_revenue - revenue) * 100)::BIGINT AS drift_cents
FROM both_ways
GROUP BY category
"""

PRICE_RANGE_HISTOGRAM = f"""
WITH {TRANSACTIONS_CTE},
binned AS (
    SELECT category,
        CASE WHEN price < price_lo THEN -1 WHEN price > price_hi THEN 10
            WHEN price = price_hi THEN 9
            ELSE ((price - price_lo) * 100)::BIGINT * 10 // ((price_hi - price_lo) * 100)::BIGINT
        END AS bin_no,
        count(*) AS n
    FROM featured JOIN price_ranges USING (category)
    GROUP BY 1, 2
)
SELECT category, bin_no::INTEGER AS bin_no,
    coalesce(n, 0) AS tx_count,
    tx_count / sum(n) OVER (PARTITION BY category) AS tx_share
FROM (SELECT category, unnest(range(-1, 11)) AS bin_no FROM price_ranges)
LEFT JOIN binned USING (category, bin_no)
"""
