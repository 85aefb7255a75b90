"""Column names and schemas shared by the operators."""

from pyspark.sql import types as T

#: Sender / user column of transactions and edges.
FROM = "from_address"
#: Receiver / item column of transactions and edges.
TO = "to_address"
#: Summed measure of an edge.
WEIGHT = "interactions_num"
#: Measure column of the transaction table.
TX_COUNT = "tx_count"
#: Activity day of a transaction row.
DATE = "date_"

EDGE_COLUMNS = (FROM, TO, WEIGHT)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(FROM, T.StringType()),
        T.StructField(TO, T.StringType()),
        T.StructField(TX_COUNT, T.LongType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField(FROM, T.StringType()),
        T.StructField(TO, T.StringType()),
        T.StructField(WEIGHT, T.LongType()),
    ]
)

SIMILARITY_SCHEMA = T.StructType(
    [
        T.StructField("wallet_1", T.StringType()),
        T.StructField("wallet_2", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("wallet_1", T.StringType()),
        T.StructField("wallet_2", T.StringType()),
        T.StructField("similarity", T.StringType()),
    ]
)
