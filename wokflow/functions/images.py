"""Decode binary image columns in the JVM, since Spark's image data source only reads files."""

import io
import uuid
import zipfile
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from wokflow.session import output_folder
from wokflow.sources import files

_UDF_NAME = "wokflow_decode_image"
_DECODED_IMAGE_SCHEMA = "height int, width int, pixels binary, error string"


def _register_java_udf(spark: SparkSession) -> None:
    """Compile the Java UDF with Spark's bundled Janino compiler, ship it to executors as a JAR and register it."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("DecodeImage.java").read_text())
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    jar_path = f"{output_folder(spark, None)}/decode-image-{uuid.uuid4().hex}.jar"
    files.write_new_file(spark, jar_path, buffer.getvalue())
    spark.sql(f"ADD JAR '{jar_path}'")
    # Register through the JVM: `registerJavaFunction` requires generic signatures, which Janino does not emit.
    java_udf = (
        compiler.getClassLoader().loadClass(f"{__package__}.DecodeImage").newInstance()
    )
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
        _DECODED_IMAGE_SCHEMA
    )
    spark._jsparkSession.udf().register(_UDF_NAME, java_udf, return_type)


def decode_image(spark: SparkSession, content: Column | str) -> Column:
    """Decode a JPEG, PNG, GIF, BMP or TIFF of any size to `height`, `width` and RGB `pixels`; set `error` on failure."""
    if not spark.catalog.functionExists(_UDF_NAME):
        _register_java_udf(spark)
    return call_function(_UDF_NAME, content)
