"""Executor-side directory listing and file reading for paths held in a DataFrame.

Spark's file sources collect every file status on the driver, and Python workers cannot use the
session's file systems or credentials. Tasks therefore call the two functions in ``FileTree.java``,
which is compiled on first use by Spark's bundled Janino compiler, so no JDK is needed.
"""

import tempfile
import threading
import zipfile
from functools import cache
from importlib.resources import files
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.sources.filesystem import qualify_path

_ENTRY_SCHEMA = "file_name string, n_bytes bigint, is_folder boolean"
_IGNORE_MISSING_FILES_KEY = "spark.sql.files.ignoreMissingFiles"
_JAR_NAME = "foliomill-file-tree.jar"

_sessions_with_jar: WeakSet[SparkSession] = WeakSet()
_jar_lock = threading.Lock()


class FileAccess:
    """Lists and reads files under ``root`` using the session's current config and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._sql = spark._jvm.org.apache.spark.sql
        self._ignore_missing = (
            spark.conf.get(_IGNORE_MISSING_FILES_KEY).lower() == "true"
        )
        hadoop_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        root = qualify_path(spark, root).rstrip("/") + "/"
        self._tree = _new_file_tree(
            spark, spark._jsc.broadcast(hadoop_conf), root, self._ignore_missing
        )

    def entries(self, dirs_df: DataFrame) -> DataFrame:
        """Return ``(file_name, n_bytes, is_folder)`` for the direct children of each ``file_name``.

        Paths are relative to the root; the empty string refers to the root itself.
        """
        encoder = self._sql.Encoders.row(
            self._sql.types.StructType.fromDDL(_ENTRY_SCHEMA)
        )
        entries_jdf = dirs_df.select("file_name")._jdf.flatMap(
            self._tree.lister(), encoder
        )
        return DataFrame(entries_jdf, self._spark)

    def contents(self, listing_df: DataFrame) -> DataFrame:
        """Read each listed file, returning ``(file_name, content)`` with binary content."""
        read_udf = _java_udf(
            self._spark, self._tree.reader(), self._sql.types.DataTypes.BinaryType
        )
        # Mark the UDF nondeterministic so Spark does not reread a file for each content filter.
        nondeterministic_udf = read_udf.asNondeterministic().withName("read_file")
        content = Column(
            nondeterministic_udf.apply(
                self._spark._jvm.PythonUtils.toSeq([F.col("file_name")._jc])
            )
        )
        files_df = listing_df.select("file_name", content.alias("content"))
        return files_df.dropna(subset="content") if self._ignore_missing else files_df


def _new_file_tree(spark: SparkSession, *args):
    with _jar_lock:
        tree_class, jar_dir = _compile_jar(spark._jvm)
        if spark not in _sessions_with_jar:
            spark.sql(f"ADD JAR '{Path(jar_dir.name, _JAR_NAME).as_uri()}'")
            _sessions_with_jar.add(spark)
    (constructor,) = tree_class.getConstructors()
    return constructor.newInstance(_java_array(spark, spark._jvm.Object, *args))


def _java_udf(spark: SparkSession, func, return_type):
    """Create a Java UDF via reflection, since Py4J might pick the Scala closure overload."""
    jvm = spark._jvm
    sql = spark._jvm.org.apache.spark.sql
    signature = (
        sql.api.java.UDF1._java_lang_class,
        sql.types.DataType._java_lang_class,
    )
    udf_method = sql.functions._java_lang_class.getMethod(
        "udf", _java_array(spark, jvm.Class, *signature)
    )
    return udf_method.invoke(None, _java_array(spark, jvm.Object, func, return_type))


def _java_array(spark: SparkSession, item_class, *items):
    array = spark.sparkContext._gateway.new_array(item_class, len(items))
    array[:] = items
    return array


@cache
def _compile_jar(jvm):
    """Compile ``FileTree``; return the class and the local directory Spark serves its JAR from."""
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath("FileTree.java").read_text("utf-8"))
    jar_dir = tempfile.TemporaryDirectory(prefix="foliomill-jar-")
    with zipfile.ZipFile(Path(jar_dir.name, _JAR_NAME), "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    return compiler.getClassLoader().loadClass("foliomill.sources.FileTree"), jar_dir
