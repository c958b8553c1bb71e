from spendcast.sources.workspace import materialize


def test_intermediate_tables_are_compressed_with_zstandard(spark):
    files = materialize(spark.range(10), "numbers").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
