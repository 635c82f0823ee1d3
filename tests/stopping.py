"""Fault injection helpers that fail a job just before or just after it publishes a new table version."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from shelfmark.sources import files


class Stopped(Exception):
    pass


@contextmanager
def _inject_publish_failure(table: str, published: bool) -> Iterator[None]:
    original_publish = files.publish_text

    def publish_with_failure(spark, path, text):
        should_fail = f"/{table}/versions/" in path
        if published or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise Stopped(path)

    with mock.patch.object(files, "publish_text", publish_with_failure):
        yield


def fail_before_publish(table: str):
    return _inject_publish_failure(table, published=False)


def fail_after_publish(table: str):
    return _inject_publish_failure(table, published=True)
