"""Completeness checks for newspaper issues, each a folder of pages listed in a METS manifest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions import markup
from foliomill.functions.paths import base_name, folder_of, is_manifest


def listed_pages(manifest: Column) -> Column:
    """Extract the distinct page file names referenced in the ``manifest`` XML."""
    links = markup.attribute_values(manifest, "FLocat", "xlink:href")
    names = F.transform(links, markup.decode_entities)
    return F.array_distinct(F.filter(names, lambda name: name.endswith(".xml")))


def issue_completeness(files: DataFrame) -> DataFrame:
    """Reconcile the pages listed in each issue's manifests against the files present."""
    file_name = F.col("file_name")
    # Append a null page to represent the manifest itself, so that manifests can be counted.
    manifest_entries = F.array_append(
        listed_pages(F.col("content")), F.lit(None).cast("string")
    )
    page_names = F.when(is_manifest(file_name), manifest_entries).otherwise(
        F.array(base_name(file_name))
    )
    page = F.col("page")
    in_manifest = F.col("in_manifest")
    is_present = F.col("present")
    is_listed = F.col("listed")
    return (
        files.select(
            folder_of(file_name).alias("issue"),
            is_manifest(file_name).alias("in_manifest"),
            page_names.alias("pages"),
        )
        .select("issue", in_manifest, F.explode_outer("pages").alias("page"))
        .groupBy("issue", page)
        .agg(
            F.count_if(page.isNull()).alias("manifests"),
            F.bool_or(~in_manifest).alias("present"),
            F.bool_or(in_manifest & page.isNotNull()).alias("listed"),
        )
        .groupBy("issue")
        .agg(
            F.sum("manifests").alias("n_manifests"),
            F.count_if(is_present).alias("n_present"),
            F.count_if(is_listed).alias("n_listed"),
            F.count_if(is_listed & ~is_present).alias("n_missing"),
            F.count_if(is_present & ~is_listed).alias("n_unlisted"),
        )
        .withColumn("is_complete", F.expr("n_listed > 0 AND n_missing = 0"))
    )
