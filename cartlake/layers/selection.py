"""Table selection for pipeline stages."""

import logging
from collections.abc import Iterable

log = logging.getLogger(__name__)


def select_names(available: Iterable[str], only: str | None) -> list[str]:
    """Return the names in the comma-separated ``only``, or all if it is unset. Unknown names are ignored."""
    available = list(available)
    if not only:
        return available
    requested = dict.fromkeys(name.strip() for name in only.split(","))
    selected = [name for name in requested if name in available]
    if not selected:
        log.warning("nothing to build: %r names none of %s", only, ", ".join(available))
    return selected
