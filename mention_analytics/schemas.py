"""Schemas of the relations the jobs read and write."""

from pyspark.sql import types as T

S = T.StringType()

DRUGS = T.StructType([T.StructField("atccode", S), T.StructField("drug", S)])

# Column names of the fields of each publication CSV kind, in file order.
PUBMED_FIELDS = ("id", "title", "date", "journal")
CLINICAL_TRIALS_FIELDS = ("id", "scientific_title", "date", "journal")
DRUG_FIELDS = ("atccode", "drug")

PUBMED_ITEM = T.StructType([T.StructField("title", S), T.StructField("date", S), T.StructField("journal", S)])
TRIAL_ITEM = T.StructType(
    [T.StructField("scientific_title", S), T.StructField("date", S), T.StructField("journal", S)]
)
JOURNAL_ITEM = T.StructType([T.StructField("date", S), T.StructField("journal", S)])

# One document per drug: where and when it is mentioned.
GRAPH = T.StructType(
    [
        T.StructField("drug", S),
        T.StructField("pubmed", T.ArrayType(PUBMED_ITEM)),
        T.StructField("clinical_trials", T.ArrayType(TRIAL_ITEM)),
        T.StructField("journals", T.ArrayType(JOURNAL_ITEM)),
    ]
)

LINES = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_number", T.LongType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("line", S),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("tr_date", S),
        T.StructField("client_id", T.LongType()),
        T.StructField("prop_id", T.LongType()),
        T.StructField("prod_price", T.DecimalType(18, 2)),
        T.StructField("prod_qty", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_type", S),
        T.StructField("product_name", S),
    ]
)

# Source labels of the two publication kinds.
PUBMED = "pubmed"
CLINICAL_TRIALS = "clinical_trials"

# What product_type is meant to hold.
CATEGORIES = ("meuble", "deco", "luminaire", "textile", "rangement", "jardin")
