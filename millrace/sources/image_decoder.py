"""A Java UDF that decodes JPEG, PNG, GIF and BMP bytes with ImageIO.

Spark's image source uses the same readers, but lists all files on the driver and spends milliseconds on each
file. The UDF is compiled at runtime by Janino, which ships with Spark, so no JDK or prebuilt JAR is needed.
"""

import io
import threading
import zipfile

from pyspark.sql import SparkSession

from millrace.runtime import new_scratch_path
from millrace.sources.filesystem import write_bytes

_NAME = "millrace_decode_image"
_CLASS = "MillraceImageDecoder"
_RESULT_SCHEMA = "height int, width int, depth int, data binary"
_JAVA_SOURCE = """
import java.awt.color.ColorSpace;
import java.awt.image.BufferedImage;
import java.io.ByteArrayInputStream;
import javax.imageio.ImageIO;
import javax.imageio.stream.MemoryCacheImageInputStream;

public class MillraceImageDecoder implements org.apache.spark.sql.api.java.UDF1 {
    public Object call(Object payload) {
        if (payload == null) return null;
        BufferedImage image;
        try {
            image = ImageIO.read(new MemoryCacheImageInputStream(new ByteArrayInputStream((byte[]) payload)));
        } catch (Exception damaged) {
            return null;
        } catch (OutOfMemoryError oversized) {
            return null;
        }
        if (image == null) return null;
        boolean isGrey = image.getColorModel().getColorSpace().getType() == ColorSpace.TYPE_GRAY;
        int height = image.getHeight(), width = image.getWidth(), depth = isGrey ? 1 : 3, at = 0;
        byte[] data = new byte[Math.toIntExact((long) height * width * depth)];
        int[] row = new int[width];
        for (int y = 0; y < height; y++) {
            if (isGrey) image.getRaster().getSamples(0, y, width, 1, 0, row);
            else image.getRGB(0, y, width, 1, row, 0, width);
            for (int x = 0; x < width; x++)
                for (int channel = 0; channel < depth; channel++) data[at++] = (byte) (row[x] >> 8 * channel);
        }
        return org.apache.spark.sql.RowFactory.create(new Object[] {height, width, depth, data});
    }
}
"""

_lock = threading.Lock()


def _register_udf(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_JAVA_SOURCE)
    with zipfile.ZipFile(jar_buffer := io.BytesIO(), "w") as archive:
        archive.writestr(f"{_CLASS}.class", compiler.getBytecodes()[_CLASS])
    jar_path = f"{new_scratch_path(spark, 'image-decoder')}.jar"
    write_bytes(spark, jar_path, jar_buffer.getvalue())
    spark.sql(f'ADD JAR "{jar_path}"')
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(_RESULT_SCHEMA)
    spark._jsparkSession.udf().register(
        _NAME, compiler.getClassLoader().loadClass(_CLASS).newInstance(), return_type
    )


def decode_image_sql(spark: SparkSession, payload_col: str) -> str:
    """Return SQL that decodes an image to ``height``, ``width``, ``depth`` and ``data``, or null if it is unreadable.

    ``data`` is row-major with ``depth`` bytes per pixel: greyscale or BGR.
    """
    with _lock:
        if not spark.catalog.functionExists(_NAME):
            _register_udf(spark)
    return f"{_NAME}({payload_col})"
