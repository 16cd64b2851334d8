"""Classify how each delivered file changed its page's metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.paths import is_xml_at_depth
from foliomill.operators.audit import audit_files, has_metrics, filter_scannable_files
from foliomill.operators.joins import bloom_filter_rows
from foliomill.operators.ranking import with_previous_value
from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS
from foliomill.sources.scratch import materialize


def delivery_effects(archive: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's ``effect`` and the page's accuracy before and after it.

    Deliveries for a path are ordered by timestamp and ID, with its file in ``archive`` as the
    baseline. The effect is the first match among: ``none`` (no metrics before or after), ``added``,
    ``withdrawn``, ``lost`` (replaced by a file without metrics), ``repeated``, ``improved``,
    ``worsened`` and ``changed`` (in metrics other than accuracy). No XML is shuffled.
    """
    file_name = F.col("file_name")
    metrics = F.when(
        is_xml_at_depth(file_name) & has_metrics(), F.struct(*METRIC_COLUMNS)
    ).alias("figures")
    delivery_metrics = audit_files(
        deliveries.withColumn("is_withdrawal", F.isnull("content"))
    ).select("delivery_id", file_name, "delivered_at", "is_withdrawal", metrics)
    affected_files = bloom_filter_rows(
        filter_scannable_files(archive), deliveries, "file_name"
    )
    history = delivery_metrics.distinct().unionByName(
        audit_files(affected_files).select(file_name, metrics), allowMissingColumns=True
    )
    # The archived file has a null timestamp, so it sorts first.
    changes = with_previous_value(
        materialize(history), "file_name", ["delivered_at", "delivery_id"], "figures"
    )

    before = F.col("previous")
    after = F.col("figures")
    gain = after[ACCURACY_COLUMN].cast("double") - before[ACCURACY_COLUMN].cast(
        "double"
    )
    effect = (
        F.when(before.isNull() & after.isNull(), "none")
        .when(before.isNull(), "added")
        .when(F.col("is_withdrawal"), "withdrawn")
        .when(after.isNull(), "lost")
        .when(after == before, "repeated")
        .when(gain > 0, "improved")
        .when(gain < 0, "worsened")
        .otherwise("changed")
    )
    return changes.filter(F.isnotnull("delivery_id")).select(
        "delivery_id",
        file_name,
        "delivered_at",
        effect.alias("effect"),
        before[ACCURACY_COLUMN].alias("accuracy_before"),
        after[ACCURACY_COLUMN].alias("accuracy_after"),
        gain.alias("accuracy_gain"),
    )
