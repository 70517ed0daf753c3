"""Output sinks: Kafka topics, the console, folders, changelogs and keyed tables."""

from curbflow.sinks.streams import Console, Folder, KafkaTopic, Sink
from curbflow.sinks.tables import Changelog, KeyedTable

__all__ = ["Changelog", "Console", "Folder", "KafkaTopic", "KeyedTable", "Sink"]
