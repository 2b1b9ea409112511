"""SQL access to the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

EVENTS_VIEW = "events"
MENTIONS_VIEW = "mentions"


def register_views(events: DataFrame, relevant: DataFrame) -> None:
    """Exposes clean events and relevant mentions as temporary views.

    Registering again replaces the views, so the call can be repeated.
    """
    events.createOrReplaceTempView(EVENTS_VIEW)
    relevant.createOrReplaceTempView(MENTIONS_VIEW)
