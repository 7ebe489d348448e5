"""Registry of batch jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "core",
    "quality",
    "timelines",
    "latency",
    "incidents",
    "users",
    "storage",
    "modelling",
)


def get_topic_jobs(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a topic's ``jobs`` module, in definition order."""
    module = import_module(f"{__package__}.{topic}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs of all topics, keyed by name."""
    return {
        name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()
    }
