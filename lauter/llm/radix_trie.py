"""A compressed radix trie of whole byte strings (Morrison's Patricia) that can spill subtrees."""

from collections.abc import Iterator
from typing import NamedTuple


class Entry(NamedTuple):
    """A byte-string key representing `weight` rows, where `owner` is the smallest row id."""

    key: bytes
    owner: int
    weight: int
    fingerprint: int


class Terminal:
    """The entries that share a key, with their smallest owner and total weight."""

    __slots__ = ("owner", "weight", "entries")

    def __init__(self, entry: Entry):
        self.owner = entry.owner
        self.weight = entry.weight
        self.entries = [entry]

    def add(self, entry: Entry) -> None:
        """Add an entry without storing a second copy of the key."""
        self.owner = min(self.owner, entry.owner)
        self.weight += entry.weight
        self.entries.append(entry._replace(key=self.entries[0].key))


class _Node:
    """A trie node for the prefix `key[:depth]`, so edge labels need not be stored separately."""

    __slots__ = ("key", "depth", "children", "terminal", "n_bytes", "spilled")

    def __init__(self, key: bytes, depth: int, n_bytes: int = 0):
        self.key = key
        self.depth = depth
        self.n_bytes = n_bytes
        self.children: dict[int, _Node] = {}
        self.terminal: Terminal | None = None
        self.spilled = False


# Memory overhead of the Python objects for one key.
_KEY_OVERHEAD_BYTES = 640


class RadixTrie:
    """Groups equal keys within a memory budget of `max_bytes`, or one key's size if larger.

    When over budget, it spills whole subtrees: their entries are returned to the caller, as is any
    later entry with a spilled prefix. Equal keys are therefore either all in memory or all spilled.
    """

    def __init__(self, max_bytes: float = float("inf")):
        self._root = _Node(b"", 0)
        self._max_bytes = max_bytes

    def insert(self, entry: Entry) -> list[Entry]:
        """Insert an entry and return any spilled entries, which may include the entry itself."""
        path = self._descend(entry.key)
        node = path[-1]
        if node.spilled:
            return [entry]
        if node.terminal is not None:
            node.terminal.add(entry)
            return []
        node.terminal = Terminal(entry)
        for ancestor in path:
            ancestor.n_bytes += len(entry.key) + _KEY_OVERHEAD_BYTES
        spilled = []
        while self._root.n_bytes > self._max_bytes and (
            entries := self._spill_subtree()
        ):
            spilled += entries
        return spilled

    def terminals(self) -> Iterator[Terminal]:
        """Iterate over the groups of equal keys that are still in memory."""
        return _iter_subtree_terminals(self._root)

    def _descend(self, key: bytes) -> list[_Node]:
        """Return the path from the root to `key` or a spilled subtree, creating nodes as needed."""
        path = [self._root]
        while (node := path[-1]).depth < len(key) and not node.spilled:
            next_byte = key[node.depth]
            child = node.children.get(next_byte)
            if child is None:
                child = _Node(key, len(key))
            elif (
                prefix_len := _common_prefix_length(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                grandchild = child
                child = _Node(key[:prefix_len], prefix_len, child.n_bytes)
                child.children[grandchild.key[prefix_len]] = grandchild
            node.children[next_byte] = child
            path.append(child)
        return path

    def _spill_subtree(self) -> list[Entry]:
        """Evict the largest subtree that does not contain every key, and return its entries."""
        path = [self._root]
        while path[-1].n_bytes == self._root.n_bytes:
            if not path[-1].children:
                return []
            path.append(
                max(path[-1].children.values(), key=lambda child: child.n_bytes)
            )
        *ancestors, subtree = path
        for ancestor in ancestors:
            ancestor.n_bytes -= subtree.n_bytes
        parent = ancestors[-1]
        stub = _Node(subtree.key[: parent.depth + 1], parent.depth + 1)
        stub.spilled = True
        parent.children[stub.key[-1]] = stub
        return [
            entry
            for terminal in _iter_subtree_terminals(subtree)
            for entry in terminal.entries
        ]


def _iter_subtree_terminals(root: _Node) -> Iterator[Terminal]:
    stack = [root]
    while stack:
        node = stack.pop()
        stack += node.children.values()
        if node.terminal is not None:
            yield node.terminal


def _common_prefix_length(a: bytes, b: bytes, start: int, limit: int) -> int:
    """Return the common prefix length, up to `limit`, of two keys that match before `start`."""
    end = min(len(a), limit)
    diff_bits = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (diff_bits.bit_length() + 7) // 8
