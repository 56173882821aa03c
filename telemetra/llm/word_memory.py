"""What tasks have worked out for the words of their texts."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Timer

import pyarrow as pa

#: Seconds without use after which a Python worker gives up what its tasks share.
IDLE_SECONDS = 5.0

_shared: dict[tuple[Callable, str], object] = {}
_timers: list[Timer] = []


def _forget() -> None:
    """Give up what is shared, and return its memory to the system."""
    _shared.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


@contextmanager
def shared[T](make: Callable[[str], T], path: str) -> Iterator[T]:
    """``make(path)``, once for all tasks that a Python worker runs one after another.

    Spark keeps its workers for later jobs, which need the memory themselves. So what no
    task has used for ``IDLE_SECONDS`` is given up.
    """
    while _timers:
        _timers.pop().cancel()
    # A task takes it out while it runs, so a late timer can't take it away.
    found = _shared.pop((make, path), None) or make(path)
    try:
        yield found
    finally:
        _shared.clear()
        _shared[make, path] = found
        timer = Timer(IDLE_SECONDS, _forget)
        timer.daemon = True
        _timers.append(timer)
        timer.start()


class WordMemory:
    """Remembers a result for each word, in bounded space.

    There are two generations of at most about ``most`` words each. When the younger one
    is full it becomes the older one, and the one before that is forgotten. A word that
    is met again returns to the younger one, so frequent words stay and rare ones go.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[tuple[str, bytes]]], most: int) -> None:
        self.learn, self.most = learn, most
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def results(self, words: set[str]) -> dict[str, bytes]:
        """A dictionary that has the results of all ``words``."""
        if len(self.young) > self.most:
            self.old, self.young = self.young, {}
        unseen = words.difference(self.young)
        again = {w: self.old[w] for w in unseen if w in self.old}
        self.young.update(again)
        self.young.update(self.learn([w for w in unseen if w not in again]))
        return self.young
