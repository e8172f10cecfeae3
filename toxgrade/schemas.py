"""Declared schemas of every input and output table, stated once."""

from pyspark.sql import types as T

FLAGS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

CORPUS_DDL = ("id STRING, comment_text STRING, toxic INT, severe_toxic INT, obscene INT, "
              "threat INT, insult INT, identity_hate INT")

PAYLOAD_DDL = ("comment_text STRING, toxic INT, severe_toxic INT, obscene INT, "
               "threat INT, insult INT, identity_hate INT")

MESSAGE_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
               "timestamp TIMESTAMP, timestampType INT")

DELIVERY_DDL = ("topic STRING, partition INT, offset BIGINT, key STRING, error STRING, "
                "reported_at TIMESTAMP")

REQUEST_DDL = "request_id BIGINT, received_at TIMESTAMP, path STRING, body STRING"

STORE_LISTING_DDL = "path STRING, size BIGINT, modified_at TIMESTAMP, content STRING"


def struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
