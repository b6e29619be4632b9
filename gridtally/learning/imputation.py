"""Imputation of carbon intensity from the energy mix.

A zone's fossil plants emit at a fairly steady rate, so its carbon intensity is approximately linear in
its carbon-free share, reaching zero at 100 percent. The model fits one linear regression per zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import log_bin
from gridtally.learning.evaluation import compute_error_metrics, save_with_errors
from gridtally.operators.joins import LookupTable
from gridtally.operators.series import hourly_means
from gridtally.schema import TIME, ZONE_HOUR
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint, resolve_output_folder

# Days of each month held out from training as the test set.
HELD_OUT_DAYS = (10, 20, 30)

# Approximate fraction of a zone's hours trimmed from each tail before fitting.
_TRIM_FRACTION = 0.03

# Strength of shrinkage towards the slope that reaches zero at 100 percent, as a sum of squared percentage points.
_PRIOR_STRENGTH = 25.0


def _is_valid_cfe() -> Column:
    return F.col("cfe").between(0, 100)


def _slope_to_zero(carbon: Column, cfe: Column) -> Column:
    return -carbon / F.greatest(100 - cfe, F.lit(1.0))


@dataclass(frozen=True)
class MixModel:
    """Per-zone linear model. ``lines`` holds each zone's ``slope`` and centroid (``usual_cfe``, ``usual_carbon``)."""

    lines: LookupTable

    @classmethod
    def fit(cls, hourly: DataFrame) -> "MixModel":
        """Fit the model on hourly ``carbon`` and ``cfe``.

        Outliers would bias the slope, so the hours with the highest and lowest emissions per fossil percent are
        trimmed. A histogram of that rate, with the regression sums in each bin, lets trimming and fitting share
        one aggregation.
        """
        cfe, carbon = F.col("cfe"), F.col("carbon")
        terms = {
            "hours": F.lit(1),
            "cfe": cfe,
            "carbon": carbon,
            "squares": cfe * cfe,
            "products": cfe * carbon,
        }
        zone_window = Window.partitionBy("zone_id")
        hours = F.col("hours")
        tail_count = F.least(
            *(
                F.sum(hours).over(zone_window.orderBy(order))
                for order in ("bin", F.desc("bin"))
            )
        )
        bins = (
            hourly.filter(carbon.isNotNull() & _is_valid_cfe())
            .groupBy("zone_id", log_bin(_slope_to_zero(carbon, cfe)).alias("bin"))
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
            .withColumn(
                "is_usual", tail_count > _TRIM_FRACTION * F.sum(hours).over(zone_window)
            )
            .filter("is_usual")
        )

        mean_cfe = F.sum(cfe) / F.sum(hours)
        mean_carbon = F.sum(carbon) / F.sum(hours)
        sum_cross_products = F.sum("products") - F.sum(cfe) * mean_carbon
        sum_squares = F.sum("squares") - F.sum(cfe) * mean_cfe
        prior = _PRIOR_STRENGTH * _slope_to_zero(mean_carbon, mean_cfe)
        coefficient_exprs = {
            "usual_cfe": mean_cfe,
            "usual_carbon": mean_carbon,
            "slope": (sum_cross_products + prior) / (sum_squares + _PRIOR_STRENGTH),
        }
        coefficients = bins.groupBy("zone_id").agg(
            *(expr.alias(name) for name, expr in coefficient_exprs.items())
        )
        return cls(LookupTable(coefficients, ["zone_id"]))

    def predict(self, hourly: DataFrame) -> DataFrame:
        """Add ``imputed``, the estimate from ``cfe``, and ``usual_carbon``, the baseline estimate without it.

        An invalid ``cfe`` falls back to the baseline. Zones not seen in training use a line through the
        average of all zones.
        """
        cfe = F.zeroifnull(F.avg("usual_cfe"))
        carbon = F.zeroifnull(F.avg("usual_carbon"))
        defaults = self.lines.table.agg(
            cfe.alias("usual_cfe"),
            carbon.alias("usual_carbon"),
            _slope_to_zero(carbon, cfe).alias("slope"),
        )
        cfe_deviation = F.when(
            _is_valid_cfe(), F.col("cfe") - F.col("usual_cfe")
        ).otherwise(0.0)
        imputed = F.greatest(
            F.col("usual_carbon") + F.col("slope") * cfe_deviation, F.lit(0.0)
        )
        with_coefficients = self.lines.attach(hourly, "left").fillna(
            defaults.first().asDict()
        )
        return with_coefficients.select(
            *hourly.columns, imputed.alias("imputed"), "usual_carbon"
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        save_table(self.lines.table, f"{folder}/lines")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MixModel":
        """Load a model written by ``save``."""
        return cls(LookupTable(spark.read.parquet(f"{folder}/lines"), ["zone_id"]))


def impute_and_test(readings: DataFrame, folder: str) -> DataFrame:
    """Impute carbon intensity where it is missing and on held-out days. Saves the model and error metrics."""
    hourly = checkpoint(hourly_means(readings).filter(F.col("cfe").isNotNull()))
    is_held_out = F.dayofmonth(TIME).isin(*HELD_OUT_DAYS)
    model = MixModel.fit(hourly.filter(~is_held_out))
    to_impute = hourly.filter(is_held_out | F.isnull("carbon"))
    estimates = checkpoint(
        model.predict(to_impute).withColumnRenamed("carbon", "actual")
    )
    save_with_errors(
        model, compute_error_metrics(estimates, ["imputed", "usual_carbon"]), folder
    )
    return estimates.select(*ZONE_HOUR, "cfe", "actual", "imputed")


def impute_missing_carbon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing carbon intensities from the carbon-free share of the same hour.

    Saves the model and its error metrics to ``models/energy_mix``. Returns ``imputed`` for hours with a missing
    value and for the held-out days.
    """
    return impute_and_test(
        read_table(spark, data_dir, "readings"),
        f"{resolve_output_folder(spark, output)}/models/energy_mix",
    )
