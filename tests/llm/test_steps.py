import platform

import pytest

from linewatch.llm.steps import SHUFFLE_CLEANUP_CONF, trim_native_memory, staged
from tests.compare import collect_sorted_rows


def test_staged_reads_from_checkpoint_dir_and_leaves_conf_unchanged(spark):
    staged_df = staged(spark.range(3))
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc's heap can be trimmed."
)
def test_trim_native_memory_succeeds_on_glibc(spark):
    assert trim_native_memory(spark)
