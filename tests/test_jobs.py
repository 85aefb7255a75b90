"""Jobs with connectors at both ends, fractional measures, empty windows and incremental refreshes."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from kinship.operators.edges import interaction_rollup
from kinship.operators.similarity import scores_from_binary
from kinship.plans import jobs

TX = "date_ date, from_address string, to_address string, tx_count bigint, loaded_at timestamp"
ROWS = [("a", "x"), ("a", "y"), ("b", "x"), ("c", "y"), ("c", "z"), ("d", "w")]


def transactions(spark, pairs):
    return spark.createDataFrame([(None, a, b, 1, None) for a, b in pairs], TX)


def scored(rows):
    return {(r.wallet_1, r.wallet_2): r.similarity for r in rows.collect()}


def expected(spark, pairs):
    return scored(scores_from_binary(transactions(spark, pairs).select("from_address", "to_address").distinct()))


def document_store():
    """A made-up document store for the test: it keeps rows as JSON lines in the folder named by an option."""

    class Store(DataSource):
        @classmethod
        def name(cls):
            return "teststore"

        def schema(self):
            return "wallet_1 string, wallet_2 string, similarity string"

        def reader(self, schema):
            folder, names = self.options["place"], schema.names

            class Reader(DataSourceReader):
                def read(self, partition):
                    for name in os.listdir(folder):
                        with open(os.path.join(folder, name)) as lines:
                            yield from (tuple(json.loads(line)[n] for n in names) for line in lines)

            return Reader()

        def writer(self, schema, overwrite):
            folder = self.options["place"]
            assert overwrite

            class Writer(DataSourceWriter):
                def write(self, rows):
                    with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
                        out.writelines(json.dumps(r.asDict()) + "\n" for r in rows)
                    return WriterCommitMessage()

            return Writer()

    return Store


def test_job_reads_and_writes_through_connectors(spark, scratch_dir):
    source, place = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "store")
    os.mkdir(place)
    transactions(spark, ROWS).write.orc(source)
    spark.dataSource.register(document_store())
    result = jobs.warehouse_similarity_job(
        spark, source, None, source_format="orc", sink_format="teststore", sink_options={"place": place}
    )
    assert scored(result.scores) == expected(spark, ROWS)
    assert result.summary.first().pairs == len(expected(spark, ROWS))


def test_fractional_measures_keep_their_fractions(spark):
    rows = spark.createDataFrame([("a", "x", 0.5), ("a", "x", 0.7), ("b", "x", None)], "from_address string, to_address string, paid double")
    assert {r[0]: r[2] for r in interaction_rollup(rows, "paid").collect()} == {"a": 1.2, "b": 0.0}


def test_window_without_objects_leaves_an_empty_collection(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bucket", "main_net", "transactions", "2024-01-05")
    os.makedirs(folder)
    with open(os.path.join(folder, "h00.csv"), "w") as out:
        out.write("date_,from_address,to_address,tx_count\n2024-01-05,a,x,1\n")
    run = lambda day: jobs.dated_similarity_job(spark, f"file://{scratch_dir}/bucket", f"{scratch_dir}/pairs", day, 2)
    assert scored(run("05012024").scores) == {("a", "a"): 1.0}
    assert scored(run("05022024").scores) == {}
