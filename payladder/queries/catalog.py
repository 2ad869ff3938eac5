"""Registry of built-in queries by name, used by the CLI."""

import inspect

from payladder.queries import (
    advisor,
    audits,
    delivery,
    feeds,
    jobs,
    payouts,
    predictions,
    reports,
    sales,
    streaming,
)

QUERIES = {
    name: function
    for module in (
        jobs,
        feeds,
        payouts,
        reports,
        advisor,
        sales,
        audits,
        delivery,
        streaming,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
