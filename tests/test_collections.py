"""How much room stored pairs take."""

import os

from kinship.sinks import files


def _size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def _scores(spark):
    wallet = "'0x' || left(sha2(cast({} AS string), 256), 40)"
    return spark.range(0, 90000, 1, 1).selectExpr(
        f"{wallet.format('id % 300')} AS wallet_1", f"{wallet.format('id div 300')} AS wallet_2", "1 / (1 + id % 7) AS similarity"
    )


def test_lines_are_compressed(spark, scratch_dir):
    target = f"{scratch_dir}/lines"
    files.write_lines(_scores(spark), target)
    lines = files.similarity_lines(_scores(spark))
    assert spark.read.text(target).exceptAll(lines).isEmpty() and spark.read.text(target).count() == 90000
    assert _size(target) < 90000 * 60
