"""Detect and merge duplicate person records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import code
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.sources.output import Commit
from tallyhouse.sources.scratch import write_scratch_table
from tallyhouse.sources.tables import TableSet

IDENTIFIER_COLUMNS = ("email", "pan_number", "phone")

# Maps each table that references people to its (foreign key column, row count alias).
PERSON_REFERENCES = {
    "accounts": ("cust_id", "account_count"),
    "loans": ("cust_id", "loan_count"),
    "sales_orders": ("customer_id", "order_count"),
    "appointments": ("patient_id", "appointment_count"),
    "care_records": ("patient_id", "record_count"),
}


def find_duplicate_people(people: DataFrame) -> DataFrame:
    """Group records that share an identifier, directly or transitively, using the lowest ID as ``master_id``.

    Each record is linked only to the lowest ID with the same value, so the edge count stays linear
    rather than quadratic even when millions of records share a value.
    """
    exploded_identifiers = F.posexplode(F.array(*map(code, IDENTIFIER_COLUMNS))).alias(
        "identifier", "value"
    )
    identifiers = people.select("person_id", exploded_identifiers).filter("value != ''")
    shared_identifiers = (
        identifiers.groupBy("identifier", "value")
        .agg(F.min("person_id").alias("first_id"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(
        identifiers, shared_identifiers, ["identifier", "value"], "inner"
    ).select("person_id", "first_id")
    return connected_components(edges).toDF("person_id", "master_id", "group_size")


def merge_people(commit: Commit, tables: TableSet) -> None:
    """Deduplicate ``people``, remap the foreign keys that reference it and append to ``merged_registrations``.

    The record with the lowest ID is kept. Its null identifiers are filled from the lowest-ID duplicate with a value.
    """
    people = tables["people"]
    id_mapping = write_scratch_table(
        find_duplicate_people(people)
        .filter("person_id != master_id")
        .select("person_id", "master_id")
    )
    commit.append("merged_registrations", id_mapping)
    fallback_identifiers = (
        people.join(id_mapping, "person_id")
        .groupBy(F.col("master_id"))
        .agg(
            *(
                F.expr(
                    f"min_by({name}, person_id) FILTER (WHERE {name} IS NOT NULL) AS other_{name}"
                )
                for name in IDENTIFIER_COLUMNS
            )
        )
        .withColumnRenamed("master_id", "person_id")
    )
    master_records = people.join(id_mapping, "person_id", "anti").join(
        fallback_identifiers, "person_id", "left"
    )
    merged_people = master_records.withColumns(
        {name: F.coalesce(name, f"other_{name}") for name in IDENTIFIER_COLUMNS}
    )
    commit.replace("people", merged_people.select(people.columns))
    for table, (column, _) in PERSON_REFERENCES.items():
        with_master_id = join_lookup(
            tables[table], id_mapping.toDF(column, "master_id"), column
        )
        commit.replace(
            table,
            with_master_id.withColumn(column, F.coalesce("master_id", column)).drop(
                "master_id"
            ),
        )


def summarise_merged_people(
    tables: TableSet, merged_registrations: DataFrame
) -> DataFrame:
    """Return each person's identifiers, registration count and number of referencing rows per table."""
    references = [
        tables[table].selectExpr(f"{column} AS person_id", f"'{name}' AS kind")
        for table, (column, name) in PERSON_REFERENCES.items()
    ]
    references.append(
        merged_registrations.selectExpr(
            "master_id AS person_id", "'registrations' AS kind"
        )
    )
    count_columns = ["registrations", *(name for _, name in PERSON_REFERENCES.values())]
    counts = (
        union_all(references)
        .groupBy("person_id")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in count_columns))
    )
    summary = (
        tables["people"]
        .select("person_id", *IDENTIFIER_COLUMNS)
        .join(counts, "person_id", "left")
        .fillna(0, count_columns)
    )
    return summary.withColumn("registrations", F.col("registrations") + 1)
