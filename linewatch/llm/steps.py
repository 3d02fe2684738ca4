"""Materialize the intermediate results of a long job so that only one step uses disk and memory at a time."""

from collections.abc import Callable
from functools import cache, partial

from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from linewatch.scratch import written

# A step's shuffle files are no longer needed once its result is materialized.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, dictionaries: bool = False) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files, unless the session config disables cleanup.

    `dictionaries` enables Parquet dictionary encoding. It is off by default because most steps hold hashes and ids,
    for which Parquet would build a dictionary only to discard it.
    """
    conf = df.sparkSession.conf
    is_cleanup_unset = conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    if is_cleanup_unset:
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        staged_df = written(
            df, {"parquet.enable.dictionary": str(dictionaries).lower()}
        )
    finally:
        if is_cleanup_unset:
            conf.unset(SHUFFLE_CLEANUP_CONF)
    trim_native_memory(df.sparkSession)
    return staged_df


def trim_native_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS, and return whether the JVM supports this.

    Planning many steps keeps the JIT compiler busy, and the C allocator retains the compiler's scratch memory.
    This can add hundreds of megabytes off-heap, which count against the container's memory limit.
    """
    try:
        _trim_command(spark.sparkContext._gateway)()
    except Py4JError:
        return False
    return True


@cache
def _trim_command(gateway: JavaGateway) -> Callable[[], str]:
    """Return a callable that trims the JVM's native heap.

    It calls through the MBeanServer interface because Py4J can't access a class that its module doesn't export.
    """
    jvm = gateway.jvm
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    args = gateway.new_array(jvm.java.lang.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    return partial(
        invoke_method.invoke,
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        args,
    )
