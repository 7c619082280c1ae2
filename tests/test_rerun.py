"""Written stages are reused until their input changes."""

from knightwatch.plans import stages


def test_a_stage_is_built_again_after_its_input_changed(spark, tmp_path):
    folder = str(tmp_path / "data")
    table = f"{folder}/numbers.parquet"

    def built():
        return stages.materialize(spark, "numbers", (folder,), lambda: spark.read.parquet(table)).count()

    spark.range(3).write.parquet(table)
    assert built() == 3
    first = stages.materialize(spark, "numbers", (folder,), lambda: 1 / 0)  # not called: nothing has changed
    spark.range(2).write.mode("append").parquet(table)
    assert built() == 5
    assert first.count() == 3
