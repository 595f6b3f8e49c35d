"""Small hand-built ranch tables for tests.  All names, tags and texts are made up."""

import datetime as dt

from pyspark.sql import Row

from herdbook.schema import FORM_FIELD_NAMES
from herdbook.sources.tables import ALL_SCHEMAS, Ranch

D = dt.date.fromisoformat


def animal(animal_id, tag, status_id=1, origin_id=1, is_assigned=True, name="Luna", weight=300.0, size=1.5,
           note=None, photo="photos/x.jpg", breed_id=1, born_on="2020-01-01", color="negro"):
    return (animal_id, name, D(born_on), weight, size, color, tag, photo, note, status_id, breed_id, origin_id,
            is_assigned)


def post(seq, form, staff_id=1, target_id=None, animal_ids=None, posted_at=None, **fields):
    values = {n: None for n in FORM_FIELD_NAMES}
    values.update(fields)
    at = posted_at or dt.datetime(2024, 1, 1) + dt.timedelta(minutes=seq)
    return (seq, at, form, staff_id, target_id, Row(**values), animal_ids)


def ranch(spark, **rows) -> Ranch:
    frames = {name: spark.createDataFrame(data, ALL_SCHEMAS[name]) for name, data in rows.items()}
    return Ranch.from_frames(spark, frames)
