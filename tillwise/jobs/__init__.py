"""End-to-end jobs that read from a catalog and write their results to caller-specified folders."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import Report, scratch_scope


def releasing_scratch(job: Callable[..., Report]) -> Callable[..., Report]:
    """Decorate a job to clean up its own scratch tables after its outputs are written."""

    @wraps(job)
    def wrapper(shop: Catalog, *args: object, **kwargs: object) -> Report:
        with scratch_scope(shop.spark):
            return job(shop, *args, **kwargs)

    return wrapper
