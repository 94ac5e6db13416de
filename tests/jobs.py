"""Look up a job function by name across the library's job modules."""

from __future__ import annotations

from newsroute.plans import collection, corpus, history, messages, pages, reports, training
from newsroute.streaming import hourly, redelivery
from newsroute.streaming import jobs as streaming

MODULES = [pages, reports, corpus, messages, training, collection, streaming, history, hourly, redelivery]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
