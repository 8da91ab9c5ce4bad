"""Decode JPEG files in a binary column with the JVM's built-in decoder.

Spark's image data source uses the same decoder, but only on files that the application has listed and whose names it
supports. These column functions accept bytes from any source and work in two steps. ``with_wrapped_jpegs`` only
prepends a header that exposes the file's status and size to every job, so filters and joins still operate on the
compressed bytes. ``with_decoded_jpegs`` decodes them in the task that needs the pixels.
"""

import io
import threading
import uuid
from importlib.resources import files as package_files
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.runtime import new_scratch_path, sql_string_literal
from pixelfold.sources.files import HadoopFolder

# UDF names and the classes in Jpeg.java that implement them.
WRAP = "pixelfold_wrap_jpeg"
DECODE = "pixelfold_decode_jpeg"
UDF_CLASSES = {WRAP: "pixelfold.Jpeg$Wrap", DECODE: "pixelfold.Jpeg$Decode"}

# Set on a session once the UDFs are registered. Streaming queries inherit both the setting and the UDFs.
JAR_CONFIG_KEY = "spark.pixelfold.jpeg.jar"

_INSTALL_LOCK = threading.Lock()


def _install_udfs(spark: SparkSession) -> None:
    """Compile and register the UDFs. Spark's bundled Janino compiler avoids the need for a JDK or a build step."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    jar_buffer = io.BytesIO()
    compiler.cook(package_files(__package__).joinpath("Jpeg.java").read_text())
    with ZipFile(jar_buffer, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{name.replace('.', '/')}.class", bytes(bytecode))
    folder = HadoopFolder(spark, new_scratch_path(spark))
    name = f"pixelfold-{uuid.uuid4().hex}.jar"
    folder.write_bytes(name, [jar_buffer.getvalue()])
    folder.remove_at_exit()
    spark.sql(f"ADD JAR {sql_string_literal(f'{folder.path}/{name}')}")

    jvm_session = spark._jsparkSession
    binary_type = getattr(spark._jvm, "org.apache.spark.sql.types.DataTypes").BinaryType
    for udf_name, class_name in UDF_CLASSES.items():
        udf_class = jvm_session.sharedState().jarClassLoader().loadClass(class_name)
        jvm_session.udf().register(udf_name, udf_class.newInstance(), binary_type)
    spark.conf.set(JAR_CONFIG_KEY, f"{folder.path}/{name}")


def wrap_jpeg(spark: SparkSession, content: str) -> Column:
    """Wrap a JPEG with complete headers so that jobs can read it like a PNG. Other content is returned unchanged."""
    with _INSTALL_LOCK:
        if not spark.conf.get(JAR_CONFIG_KEY, None):
            _install_udfs(spark)
    return F.call_udf(WRAP, content)


def with_wrapped_jpegs(files: DataFrame) -> DataFrame:
    """Wrap the JPEGs in ``content`` so all jobs accept them. A truncated file keeps its dimensions and partial data."""
    return files.withColumn("content", wrap_jpeg(files.sparkSession, "content"))


def with_decoded_jpegs(files: DataFrame) -> DataFrame:
    """Decode the files wrapped by ``with_wrapped_jpegs``.

    ``status``, if present, becomes ``too_large`` when an image exceeds the decoder's limit of 2**31 pixels, or when
    its pixel data exceeds the row size limit even after deflate compression.
    """
    if not files.sparkSession.conf.get(JAR_CONFIG_KEY, None):
        return files
    decoded = files.withColumn("content", F.call_udf(DECODE, "content"))
    if "status" not in files.columns:
        return decoded
    return decoded.withColumn(
        "status", F.expr("if(status = 'ok' AND content IS NULL, 'too_large', status)")
    )
