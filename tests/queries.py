"""Look up a runnable report by name across the library's plan modules."""

from duebook.plans import accounts, audits, jobs, reports
from duebook.streaming import jobs as streams


def report(name: str):
    for module in (reports, accounts, audits, jobs, streams):
        fn = getattr(module, name, None)
        if fn is not None and callable(fn):
            return fn
    raise KeyError(name)
