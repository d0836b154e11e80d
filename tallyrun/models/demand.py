"""Model purchase quantity as a function of discount and price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun.operators.joins import lookup_join

# Predictors are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_discount_response(
    transactions: DataFrame, category_meta: DataFrame
) -> DataFrame:
    """Regress quantity on discount and log price for each category in ``category_meta``.

    With two predictors, least squares has a closed form in the means and covariances, so one
    aggregation fits all categories. Coefficients are null when there is no unique solution.
    """
    y = F.col("quantity")
    a = F.col("discount")
    b = F.log("price")
    pairs = {
        "aa": (a, a),
        "ab": (a, b),
        "bb": (b, b),
        "ay": (a, y),
        "by": (b, y),
        "yy": (y, y),
    }
    moments = (
        transactions.filter((F.col("price") > 0) & (y > 0))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.avg(value).alias(name)
                for name, value in (("y", y), ("a", a), ("b", b))
            ),
            *(F.covar_pop(*pair).alias(name) for name, pair in pairs.items()),
            ((F.min(a) < F.max(a)) & (F.min(b) < F.max(b))).alias("predictors_vary"),
            (F.min(y) < F.max(y)).alias("quantity_varies"),
        )
    )
    aa, ab, bb, ay, by, yy = map(F.col, pairs)
    determinant = aa * bb - ab * ab
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * aa * bb
    is_identifiable = F.col("predictors_vary") & (F.col("n_rows") >= 3) & is_full_rank
    discount_coef = F.when(
        is_identifiable, F.try_divide(ay * bb - by * ab, determinant)
    )
    log_price_coef = F.when(
        is_identifiable, F.try_divide(by * aa - ay * ab, determinant)
    )
    r_squared = F.try_divide(discount_coef * ay + log_price_coef * by, yy)
    return lookup_join(moments, category_meta, ["category"], "semi").select(
        "category",
        "n_rows",
        (F.col("y") - discount_coef * F.col("a") - log_price_coef * F.col("b")).alias(
            "intercept"
        ),
        discount_coef.alias("discount_effect"),
        log_price_coef.alias("log_price_effect"),
        F.when(F.col("quantity_varies"), r_squared).alias("r_squared"),
    )
