"""Models that a Python worker has loaded.

Functions sent to workers import this module there, so its dictionary lives as
long as the worker and is never sent along with a task.
"""

from __future__ import annotations

from collections.abc import Callable

_MODELS: dict[str, object] = {}


def loaded(key: str, load: Callable[[], object]) -> object:
    """The worker's model for ``key``, loaded on first use."""
    if key not in _MODELS:
        _MODELS[key] = load()
    return _MODELS[key]
