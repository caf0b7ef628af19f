"""Risk models for late invoice payment and outlet lapse (churn)."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import totals
from tierpay.functions.months import Month, in_months, month_number, up_to_month
from tierpay.operators.keys import CUSTOMER_KEYS, MONTH_KEYS
from tierpay.operators.receivables import (
    extract_invoice_number,
    filter_receivables_by_months,
)
from tierpay.operators.sales import get_monthly_buyers
from tierpay.run import DEFAULT_RUN, NEXT_MONTH
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_LATE_PAYMENT_FEATURES = {
    "customer's past rate of not paying": "(past_unpaid + 1) / (past_open + 3)",
    "their invoices left unpaid": "log1p(past_unpaid)",
    "their invoices paid late in the month": "log1p(past_open - past_unpaid)",
    "their invoices paid early": "log1p(past_settled)",
    "their invoices paid so far this month": "log1p(now_settled)",
    "their invoices open now": "log1p(now_open)",
    "part payment made": "int(paid > 0)",
    "open amount": "log1p(open_amount)",
    "days overdue": "greatest(least(coalesce(datediff(cutoff_date, due_date), 0), 90), -30)",
}

_LAPSE_FEATURES = {
    "amount this month": "log1p(amount)",
    "sales this month": "log1p(sales_rows)",
    "usual amount": "log1p(usual_amount)",
    "months with purchases": "months_bought",
    "months without": "log1p(months_known - months_bought)",
    "pause before this month": "log1p(pause)",
    "regularity": "(months_bought + 1) / (months_known + 2)",
    "first month": "int(months_known = 1)",
}


def late_payment_risk(
    spark: SparkSession,
    data_dir: str,
    month: Month = NEXT_MONTH,
    history: int = 12,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Predict the probability that each invoice open at the first cutoff is unpaid at month end.

    The model is trained on the preceding ``history`` months. ``unpaid`` is the observed outcome,
    included for evaluation; no data after the month's first cutoff leaks into ``risk``.
    """
    receivables = filter_receivables_by_months(
        Inputs(spark, data_dir)["receivables"], month.back(history)
    )
    invoices = materialize(_invoices_at_first_cutoff(receivables, scheme))
    history_window = (
        Window.partitionBy("customer_key")
        .orderBy(*MONTH_KEYS)
        .rowsBetween(-history, -1)
    )
    counts = {
        "open": F.expr("count_if(open_amount > 0)"),
        "settled": F.expr("count_if(open_amount <= 0)"),
        "unpaid": F.expr("count_if(open_amount > 0 AND unpaid)"),
    }
    payment_history = invoices.groupBy(CUSTOMER_KEYS).agg(
        *(counts[name].alias(f"now_{name}") for name in ("open", "settled")),
        *(
            F.sum(count).over(history_window).alias(f"past_{name}")
            for name, count in counts.items()
        ),
    )
    examples = materialize(
        invoices.filter("open_amount > 0").join(
            payment_history.fillna(0), CUSTOMER_KEYS
        )
    )
    risk = _fit_logistic_regression(
        examples.filter(up_to_month(month.plus(-1))), _LATE_PAYMENT_FEATURES, "unpaid"
    )
    current_invoices = examples.filter(in_months([month]))
    return current_invoices.select(
        "customer_key", "invoice_no", "open_amount", "unpaid", risk
    )


def outlet_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    month: Month = DEFAULT_RUN.period,
    history: int = 3,
) -> DataFrame:
    """Predict the probability that each outlet buying in ``month`` buys nothing the next month.

    The model is trained on buyers from the preceding ``history`` months, with point-in-time
    features from their full purchase history. ``lapsed`` is the observed outcome; no sales after
    ``month`` leak into ``risk``.
    """
    features = build_lapse_features(
        Inputs(spark, data_dir)["monthly_sales"].filter(up_to_month(month.plus(1)))
    )
    month_no = F.col("month_no")
    examples = materialize(
        features.filter(month_no.between(month.number - history, month.number))
    )
    risk = _fit_logistic_regression(
        examples.filter(month_no < month.number), _LAPSE_FEATURES, "lapsed"
    )
    return examples.filter(month_no == month.number).select(
        "customer_key", F.col("amount").alias(f"{month.name}_amount"), "lapsed", risk
    )


def build_lapse_features(sales: DataFrame) -> DataFrame:
    """Build purchase history features and the ``lapsed`` label per outlet and purchase month."""
    history_window = Window.partitionBy("customer_key").orderBy("month_no")
    month_no = F.col("month_no")
    columns = {
        "lapsed": ~F.lead(month_no).over(history_window).eqNullSafe(month_no + 1),
        "pause": F.coalesce(
            month_no - F.lag(month_no).over(history_window) - 1, F.lit(0)
        ),
        "months_bought": F.count("*").over(history_window),
        "months_known": month_no - F.min(month_no).over(history_window) + 1,
        "usual_amount": F.avg(F.expr("double(amount)")).over(history_window),
    }
    return (
        get_monthly_buyers(sales)
        .withColumn("month_no", month_number())
        .withColumns(columns)
    )


def _invoices_at_first_cutoff(receivables: DataFrame, scheme: Scheme) -> DataFrame:
    """Return invoices as of each month's first cutoff, flagging those unpaid at month end."""
    valid_receivables = receivables.dropna(subset=["customer_key", "invoice_no"])
    first_cutoffs = valid_receivables.groupBy(MONTH_KEYS).agg(
        F.min("cutoff_date").alias("cutoff_date")
    )
    invoice_month_window = Window.partitionBy(*CUSTOMER_KEYS, "invoice_no")
    return (
        valid_receivables.groupBy(
            *CUSTOMER_KEYS, extract_invoice_number(scheme), "cutoff_date"
        )
        .agg(
            *totals("paid", open_amount="coalesce(due, 0) - coalesce(paid, 0)"),
            F.max("due_date").alias("due_date"),
        )
        .withColumn(
            "unpaid",
            F.expr("max_by(open_amount > 0, cutoff_date)").over(invoice_month_window),
        )
        # Safe to broadcast: one row per month.
        .join(F.broadcast(first_cutoffs), "cutoff_date", "left_semi")
    )


def _fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, str], label_column: str
) -> Column:
    """Fit a logistic regression and return its predicted ``risk`` as a column expression."""
    feature_columns = [F.expr(f"double({feature})") for feature in features.values()]
    label_counts = examples.selectExpr(
        f"count_if({label_column}) AS hits", "count(*) AS cases"
    ).first()
    if label_counts.hits in (0, label_counts.cases):
        return F.lit((label_counts.hits + 1) / (label_counts.cases + 2)).alias("risk")
    training_data = examples.withColumns(
        {
            "features": array_to_vector(F.array(feature_columns)),
            "label": F.col(label_column).cast("double"),
        }
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (column * weight for column, weight in zip(feature_columns, weights)),
        model.intercept,
    )
    return F.round(1 / (1 + F.exp(-log_odds)), 6).alias("risk")
