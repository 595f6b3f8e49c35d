"""Jobs applying one kind of form to the ranch tables read from a folder.

Each job validates the forms, applies the accepted ones, writes the appended
rows, rewritten tables and quarantined posts into a new run folder, and returns
the rows the change reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdbook.operators import changes as C
from herdbook.plans.apply import run_changes
from herdbook.sources.tables import Ranch


def register_animals_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the animals of valid registration posts, each with a first weighing on its birth date."""
    return run_changes(spark, "register_animals", C.register_animals(Ranch.open(spark, root)))


def update_animals_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply valid animal edits; photo and note change only when typed."""
    return run_changes(spark, "update_animals", C.update_animals(Ranch.open(spark, root)))


def mark_dead_job(spark: SparkSession, root: str) -> DataFrame:
    """Set the animals named in death posts to dead."""
    return run_changes(spark, "mark_dead", C.mark_dead(Ranch.open(spark, root)))


def delete_animals_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete animals with their feedings, treatments and weighings unless a trade names them."""
    return run_changes(spark, "delete_animals", C.delete_animals(Ranch.open(spark, root)))


def upsert_counterparties_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert new and overwrite edited customers and suppliers."""
    return run_changes(spark, "upsert_counterparties", C.upsert_counterparties(Ranch.open(spark, root)))


def register_staff_job(spark: SparkSession, root: str) -> DataFrame:
    """Register staff with derived usernames, refusing taken ones."""
    return run_changes(spark, "register_staff", C.register_staff(Ranch.open(spark, root)))


def toggle_staff_job(spark: SparkSession, root: str) -> DataFrame:
    """Flip the active flag once per toggle post."""
    return run_changes(spark, "toggle_staff", C.toggle_staff(Ranch.open(spark, root)))


def upsert_feed_lots_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert new and overwrite edited feed lots; allocated costs stay."""
    return run_changes(spark, "upsert_feed_lots", C.upsert_feed_lots(Ranch.open(spark, root)))


def feed_allocation_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Spread valid feeding posts as equal shares over the available herd."""
    return run_changes(spark, "feed_allocation_run", C.allocate_feed(Ranch.open(spark, root)))


def void_feedings_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove every share of a date and feed name, over all lots of the name."""
    return run_changes(spark, "void_feedings", C.void_feedings(Ranch.open(spark, root)))


def receive_medicines_job(spark: SparkSession, root: str) -> DataFrame:
    """Restock a pack of the same name and content, else create medicine and pack."""
    return run_changes(spark, "receive_medicines", C.receive_medicines(Ranch.open(spark, root)))


def update_medicines_job(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite edited packs and rename their medicine."""
    return run_changes(spark, "update_medicines", C.update_medicines(Ranch.open(spark, root)))


def upsert_treatments_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert or overwrite treatments, finding the animal by ear tag."""
    return run_changes(spark, "upsert_treatments", C.upsert_treatments(Ranch.open(spark, root)))


def record_weighings_job(spark: SparkSession, root: str) -> DataFrame:
    """Append weighings and copy the last entered size, weight and note to the animal."""
    return run_changes(spark, "record_weighings", C.record_weighings(Ranch.open(spark, root)))


def update_weighings_job(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite edited weighings; size and the animal stay."""
    return run_changes(spark, "update_weighings", C.update_weighings(Ranch.open(spark, root)))


def record_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Record purchases with one line per animal and mark the animals assigned."""
    return run_changes(spark, "record_purchases", C.record_purchases(Ranch.open(spark, root)))


def void_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove voided purchases and their lines and unassign the animals."""
    return run_changes(spark, "void_purchases", C.void_purchases(Ranch.open(spark, root)))


def record_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Record sales with one line per animal and set the animals to sold."""
    return run_changes(spark, "record_sales", C.record_sales(Ranch.open(spark, root)))


def void_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove voided sales and their lines and return the animals to available."""
    return run_changes(spark, "void_sales", C.void_sales(Ranch.open(spark, root)))
