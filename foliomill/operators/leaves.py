"""Flatten JSON with an unknown schema into leaf values and their paths."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.sources.scratch import materialize


def flatten_json(df: DataFrame, key: str, document: Column) -> DataFrame:
    """Return ``(key, path, kind, value)`` for every non-null leaf of each row's JSON ``document``.

    ``path`` is a JSON Pointer. ``kind`` is string, number, boolean, empty_array or empty_object.
    ``value`` is the decoded text for strings and the JSON text otherwise. Each iteration expands
    one level of nesting, without a shuffle, until only leaves remain.
    """
    json_text = F.col("json")
    has_children = json_text.rlike(r"\A[\[{]") & ~json_text.isin("[]", "{}")
    roots = df.select(key, F.lit("").alias("path"), document.alias("json"))
    levels = [materialize(roots)]
    while not (containers := levels[-1].filter(has_children)).isEmpty():
        children = containers.select(
            key, "path", F.inline(_json_children(json_text)).alias("step", "json")
        )
        children = children.withColumn("path", F.concat_ws("/", "path", "step")).drop(
            "step"
        )
        levels.append(materialize(children))

    kind = (
        F.when(json_text.startswith('"'), "string")
        .when(json_text == "[]", "empty_array")
        .when(json_text == "{}", "empty_object")
        .when(json_text.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    value = F.when(
        json_text.startswith('"'), F.parse_json(json_text).cast("string")
    ).otherwise(json_text)
    leaves = reduce(DataFrame.union, levels).filter(
        ~has_children & (json_text != "null")
    )
    return leaves.select(key, "path", kind.alias("kind"), value.alias("value"))


def _json_children(container: Column) -> Column:
    """Return a ``(step, json)`` struct for each array element or object field."""

    def build_child(path_segment: Column, value: Column) -> Column:
        escaped = F.replace(
            F.replace(path_segment, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return F.struct(escaped.alias("step"), F.to_json(value).alias("json"))

    parsed = F.parse_json(container)
    elements = F.transform(
        parsed.cast("array<variant>"),
        lambda value, index: build_child(index.cast("string"), value),
    )
    fields = F.transform(
        F.map_entries(parsed.cast("map<string,variant>")),
        lambda field: build_child(field["key"], field["value"]),
    )
    return F.when(container.startswith("["), elements).otherwise(fields)
