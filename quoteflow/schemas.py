"""Record schemas of the quote data model, declared once.

Column names follow the producing application: ``Cryptomonnaie`` is the
asset, ``PrixOuverture`` the open, ``PrixCloture`` the close and
``_Moyen`` marks a mean.
"""

from pyspark.sql import types as T

DATE = "Date"
ASSET = "Cryptomonnaie"
OPEN = "PrixOuverture"
CLOSE = "PrixCloture"
VOLUME = "Volume"
MEAN_CLOSE = "PrixCloture_Moyen"
PREDICTED = "Predicted_PrixCloture"
RANK = "rang"
FILE_NAME = "file_name"

QUOTE_COLUMNS = [DATE, ASSET, OPEN, CLOSE, VOLUME]
PRICE_COLUMNS = [OPEN, CLOSE, VOLUME]

# A daily quote row as stored in CSV landings and Parquet files.
QUOTE = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(ASSET, T.StringType()),
        T.StructField(OPEN, T.DoubleType()),
        T.StructField(CLOSE, T.DoubleType()),
        T.StructField(VOLUME, T.DoubleType()),
    ]
)

# A quote message on the topic, as the windowed stream reads it: the date
# stays text until the event-time step, prices are 32-bit floats.
QUOTE_MESSAGE = T.StructType(
    [
        T.StructField(DATE, T.StringType()),
        T.StructField(ASSET, T.StringType()),
        T.StructField(OPEN, T.FloatType()),
        T.StructField(CLOSE, T.FloatType()),
        T.StructField(VOLUME, T.FloatType()),
    ]
)

# The same message read at double precision.
QUOTE_MESSAGE_DOUBLE = T.StructType(
    [
        T.StructField(DATE, T.StringType()),
        T.StructField(ASSET, T.StringType()),
        T.StructField(OPEN, T.DoubleType()),
        T.StructField(CLOSE, T.DoubleType()),
        T.StructField(VOLUME, T.DoubleType()),
    ]
)

# One window mean on the result topic.
WINDOW_MEAN_MESSAGE = T.StructType(
    [
        T.StructField(ASSET, T.StringType()),
        T.StructField(
            "window",
            T.StructType(
                [
                    T.StructField("start", T.TimestampType()),
                    T.StructField("end", T.TimestampType()),
                ]
            ),
        ),
        T.StructField(MEAN_CLOSE, T.DoubleType()),
    ]
)

# A row of the sales export.
SALE = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("sale_quantity", T.IntegerType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("region", T.StringType()),
    ]
)

# A topic record as a topic reader returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
