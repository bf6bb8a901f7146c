"""A deterministic finite automaton (DFA) that accepts exactly the token sequences a BPE merge list can produce.

Construction starts from one state with an arc for every byte. Each merge of u and v is applied as a gadget
(Berglund, Martens and van der Merwe, 2024; Cognetta and Okazaki, 2024): every path u, v gets a parallel arc uv, and
the u arcs are redirected to a copy of their target state without the v arc. All arcs for a token share one target
state, so a state is identified by its excluded arcs. Every word has exactly one accepting path: its tokenisation.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

Merge = tuple[int, int, int]
_NO_TOKEN = -1


class TokenAutomaton(NamedTuple):
    """The automaton's lookup tables, indexed by token id unless noted otherwise."""

    # The bytes that label each token's arcs.
    labels: list[bytes]
    # Each token's target state, as a bitmap of the columns that have no outgoing arc from that state.
    targets: list[bytes]
    # Each token's column in those bitmaps. Tokens with the same source states share a column.
    columns: list[int]
    # The longest token whose label is a proper prefix of this token's label.
    shorter: list[int]
    # Label trie: transitions from 256 * node + byte to the child node, and the longest matching token at each node.
    trie_steps: dict[int, int]
    trie_tokens: list[int]

    def encode(self, word: bytes) -> list[int]:
        """Tokenise a word by greedy longest match with backtracking. Each offset is entered at most once."""
        labels, targets, columns, prefix_tokens, trie_transitions, trie_tokens = self
        path, failed_offsets, offset = [], set(), 0
        while offset < len(word):
            node = 0
            for pos in range(offset, len(word)):
                if (child := trie_transitions.get(node << 8 | word[pos])) is None:
                    break
                node = child
            token = trie_tokens[node]
            while True:
                column = columns[token]
                end = offset + len(labels[token])
                if end not in failed_offsets and not (
                    path and targets[path[-1]][column >> 3] >> (column & 7) & 1
                ):
                    break
                while prefix_tokens[token] == _NO_TOKEN:
                    failed_offsets.add(offset)
                    token = path.pop()
                    offset -= len(labels[token])
                token = prefix_tokens[token]
            path.append(token)
            offset = end
        return path


def _compute_excluded_columns(
    merges: Sequence[Merge], token_count: int
) -> tuple[list[int], list[range]]:
    """Return each token's column and the range of columns that each gadget excludes from its new state.

    A state that excludes arc v also excludes the arcs that later gadgets derive from v. Tokens are ordered so
    that v and those derived tokens are contiguous.
    """
    subtree_sizes = [1] * token_count
    offsets = {}
    widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    positions, next_position = [0] * token_count, 0
    for token in range(token_count):
        if token not in offsets:
            positions[token], next_position = (
                next_position,
                next_position + subtree_sizes[token],
            )
    for left, _, merged in merges:
        positions[merged] = positions[left] + offsets[merged]
    spans = [
        (positions[right], positions[right] + width)
        for (_, right, _), width in zip(merges, reversed(widths))
    ]
    boundaries = sorted({boundary for span in spans for boundary in span})
    excluded_ranges = [
        range(bisect_right(boundaries, start), bisect_right(boundaries, end))
        for start, end in spans
    ]
    return [
        bisect_right(boundaries, position) for position in positions
    ], excluded_ranges


def _apply_gadgets(
    merges: Sequence[Merge], labels: Sequence[bytes]
) -> tuple[dict[int, int], list[int]]:
    """Return the target state of each reachable token, as a bitmask of excluded columns, and each token's column."""
    columns, excluded_ranges = _compute_excluded_columns(merges, len(labels))
    state_masks = {token: 0 for token, label in enumerate(labels) if len(label) == 1}
    for (left, right, merged), span in zip(merges, excluded_ranges):
        if (
            left in state_masks
            and right in state_masks
            and not state_masks[left] >> columns[right] & 1
        ):
            state_masks[merged] = state_masks[right]
            state_masks[left] |= (1 << span.stop) - (1 << span.start)
    return state_masks, columns


def _build_label_trie(
    labels: Sequence[bytes], tokens: Sequence[int]
) -> tuple[list[int], dict[int, int], list[int]]:
    prefix_tokens = [_NO_TOKEN] * len(labels)
    transitions = {}
    node_tokens = [_NO_TOKEN]
    for token in sorted(tokens, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            if (node << 8 | byte) not in transitions:
                transitions[node << 8 | byte] = len(node_tokens)
                node_tokens.append(node_tokens[node])
            node = transitions[node << 8 | byte]
        prefix_tokens[token], node_tokens[node] = node_tokens[node], token
    return prefix_tokens, transitions, node_tokens


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Compile BPE merges, ordered by descending priority, into an automaton.

    Each merge must create a new token from existing ones, as it does in any trained BPE model.
    """
    labels = [b""] * (max(vocabulary.values()) + 1)
    for label, token in vocabulary.items():
        labels[token] = label
    known_labels = {label for label in vocabulary if len(label) == 1}
    for left, right in merges:
        if (
            left not in known_labels
            or right not in known_labels
            or left + right in known_labels
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones."
            )
        known_labels.add(left + right)
    id_merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in merges
    ]
    state_masks, columns = _apply_gadgets(id_merges, labels)
    bitmap_bytes = (max(columns) + 1) // 8 + 1
    bitmaps = {
        state: state.to_bytes(bitmap_bytes, "little")
        for state in {0, *state_masks.values()}
    }
    targets = [bitmaps[state_masks.get(token, 0)] for token in range(len(labels))]
    return TokenAutomaton(
        labels, targets, columns, *_build_label_trie(labels, list(state_masks))
    )
