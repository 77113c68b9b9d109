"""A skip-chain conditional random field (Sutton and McCallum, 2004) for PII detection.

The variables are tokens that start with a capital or a digit, tokens that follow a cue word such as
'dr' or 'name', and all other mentions of a word that follows a cue or is capitalized mid-sentence.
The remaining tokens are fixed as non-entities and only serve as features. Chain edges connect
adjacent variables. Skip edges connect mentions of the same word within a text, ignoring case and a
trailing s, so evidence at one mention propagates to the others. The graph has cycles, so inference
uses loopy belief propagation.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from loanrisk.llm.components import merge_roots
from loanrisk.llm.words import group_start_mask, hash_spans, find_true_runs, mix64

LABELS = ("outside", "name", "address", "identifier")

# After this many updates, a message is increasingly damped so that it cannot oscillate forever.
UNDAMPED_PASSES = 32

# Minimum document frequency for a feature to get a weight. Rarer features would only let the model
# memorize names in the training set instead of learning to generalize.
MIN_TEXTS_PER_FEATURE = 15

# Link each mention to the next two, which keeps the edge count linear in the text length.
SKIP_DISTANCES = (1, 2)

# Edge types: adjacent tokens one character apart, two characters apart, and repeated mentions.
TIGHT, LOOSE, SKIP = range(3)

# Words that may precede an uncapitalized name, and the maximum token distance to the name's end.
CUE_WORDS = """
    mr mrs ms dr prof dear name named author signed written contact sincerely regards patient herr
    herrn frau monsieur madame mme appelle señor señora sr sra llamo
""".split()
CUE_REACH = 3

# Minimum belief, computed without skip edges, for a mention to count as evidence for a label.
MIN_CUE_BELIEF = 0.7

_OTHER, _LOWER, _UPPER, _DIGIT = range(4)


class CharacterTable:
    """Character class and lowercase lookups for the four Unicode planes that contain letters."""

    def __init__(self) -> None:
        class_map = {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT}
        characters = [chr(code_point) for code_point in range(0x40000)]
        categories = map(unicodedata.category, characters)
        classes = [
            class_map.get(cat, _LOWER if cat[0] in "LM" else _OTHER)
            for cat in categories
        ]
        self.classes = np.array(classes, np.uint8)
        self.lowered = np.array(
            [ord(char.lower()[0]) for char in characters], np.uint32
        )
        cue_code_points = np.array(list(map(ord, " ".join(CUE_WORDS))), np.uint32)
        self.cue_words = hash_spans(
            cue_code_points, *find_true_runs(cue_code_points != ord(" "))
        )


class TokenGraph:
    """The CRF variables for a batch of texts, with their positions, hashed features and edges."""

    def __init__(self, texts: Sequence[str], char_table: CharacterTable) -> None:
        code_points = np.frombuffer(
            ("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32
        )
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )
        classes = char_table.classes.take(code_points, mode="clip")
        lowered = char_table.lowered.take(code_points, mode="clip")
        starts, ends = find_true_runs(classes != _OTHER)
        word_hashes = hash_spans(lowered, starts, ends)
        token_offsets = np.searchsorted(starts, text_starts)

        has_final_s = (lowered[ends - 1] == ord("s")) & (ends - starts > 2)
        stems = hash_spans(
            lowered, starts, ends - has_final_s
        ) + offsets_to_row_indices(token_offsets).view("u8")
        follows_space = (starts - np.roll(ends, 1) == 1) & (
            code_points[starts - 1] == ord(" ")
        )
        is_candidate = (classes[starts] == _UPPER) & follows_space
        cue_indices = np.flatnonzero(_is_in(word_hashes, char_table.cue_words))
        remaining_tokens = (
            token_offsets[np.searchsorted(token_offsets, cue_indices, "right")]
            - cue_indices
            - 1
        )
        cue_distance = np.zeros(len(word_hashes), np.int8)
        for distance in range(CUE_REACH, 0, -1):
            cue_distance[cue_indices[remaining_tokens >= distance] + distance] = (
                distance
            )
        is_candidate |= cue_distance > 0
        var_tokens = np.flatnonzero(
            (classes[starts] >= _UPPER) | _is_in(stems, stems[is_candidate])
        )
        self.rows = np.searchsorted(token_offsets, var_tokens, "right") - 1
        self.starts, self.ends = (
            offsets[var_tokens] - text_starts[self.rows] for offsets in (starts, ends)
        )
        first_token = token_offsets[self.rows]
        last_token = token_offsets[self.rows + 1] - 1

        def get_neighbours(shift: int) -> tuple[np.ndarray, np.ndarray]:
            tokens = np.clip(var_tokens + shift, first_token, last_token)
            return tokens, tokens == var_tokens + shift

        def get_word(shift: int) -> np.ndarray:
            tokens, in_bounds = get_neighbours(shift)
            return word_hashes[tokens] * in_bounds

        def get_shape(shift: int) -> np.ndarray:
            tokens, in_bounds = get_neighbours(shift)
            first_class = classes[starts[tokens]]
            last_class = classes[ends[tokens] - 1]
            length = np.minimum(
                ends[tokens] - starts[tokens], np.where(last_class == _DIGIT, 26, 2)
            )
            return (length * 16 + first_class * 4 + last_class) * in_bounds

        def get_gap(shift: int) -> np.ndarray:
            (before, has_before), (after, has_after) = get_neighbours(
                shift
            ), get_neighbours(shift + 1)
            width = np.minimum(starts[after] - ends[before], 3)
            return (lowered[ends[before]].astype(np.int64) * 4 + width) * (
                has_before & has_after
            )

        suffix = hash_spans(
            lowered,
            np.maximum(ends[var_tokens] - 4, starts[var_tokens]),
            ends[var_tokens],
        )
        word_shape = get_shape(0)
        gap_before = get_gap(-1)
        gap_after = get_gap(0)
        cue = (
            word_hashes[var_tokens - cue_distance[var_tokens]]
            * (cue_distance[var_tokens] > 0),
            cue_distance[var_tokens],
        )
        after_cue = word_hashes[
            var_tokens - np.maximum(cue_distance[var_tokens] - 1, 0)
        ] * (cue_distance[var_tokens] > 1)
        self.features = _hash_features(
            (np.zeros_like(var_tokens),),
            (get_word(0),),
            (suffix,),
            (word_shape,),
            (get_word(-1),),
            (get_word(-1), gap_before),
            (get_word(-2), get_shape(-1), gap_before),
            (get_word(-2), get_word(-1)),
            (get_word(1), gap_after),
            (get_word(2), get_shape(1), gap_after),
            (get_shape(-1), gap_before, word_shape),
            (word_shape, gap_after, get_shape(1)),
            (*cue, word_shape),
            (*cue, after_cue),
        )

        adjacent = np.flatnonzero(
            (np.diff(var_tokens) == 1) & (np.diff(self.rows) == 0)
        )
        adjacent = adjacent[gap_after[adjacent] // 4 != ord("\n")]
        chain_sources = [adjacent[gap_after[adjacent] % 4 == width] for width in (1, 2)]
        mentions = np.argsort(stems[var_tokens], kind="stable")
        groups = np.cumsum(group_start_mask(stems[var_tokens[mentions]]))
        skip_edges = []
        for distance in SKIP_DISTANCES:
            left = np.flatnonzero(groups[:-distance] == groups[distance:])
            skip_edges.append(np.stack([mentions[left], mentions[left + distance]]))
        self.edges = [
            *((left, left + 1) for left in chain_sources),
            tuple(np.hstack(skip_edges)),
        ]

    def labels_from(
        self, spans: Sequence[Sequence[tuple[str, int, int]]]
    ) -> np.ndarray:
        """Return each variable's label from its text's spans, ignoring kinds not in ``LABELS``."""
        labels = np.zeros(len(self.rows), int)
        for row, row_spans in enumerate(spans):
            variables = np.arange(*np.searchsorted(self.rows, [row, row + 1]))
            for kind, start, end in row_spans:
                if kind in LABELS:
                    in_span = (self.starts[variables] >= start) & (
                        self.starts[variables] < end
                    )
                    labels[variables[in_span]] = LABELS.index(kind)
        return labels


class SkipChainCrf(NamedTuple):
    """CRF log potentials: ``weights`` by label and feature, ``pairs`` by edge type and label pair.

    ``known`` is the sorted vocabulary of feature hashes. Its first entry, 0, represents all unknown
    features.
    """

    known: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.7,
    ) -> "SkipChainCrf":
        """Maximise the likelihood of labelled graphs with AdaGrad, using beliefs as marginals."""
        num_labels = len(LABELS)
        identity = np.eye(len(LABELS), dtype=np.float32)
        vocab = _frequent_features([graph for graph, _ in batches])
        shapes = (num_labels, len(vocab)), (3, num_labels, num_labels)
        model = cls(vocab, *(np.zeros(shape, np.float32) for shape in shapes))
        weight_grad_squares, pair_grad_squares = map(np.ones, shapes)
        batch_feature_ids = [model.numbers(graph) for graph, _ in batches]
        for _ in range(epochs):
            for (graph, labels), feature_ids in zip(batches, batch_feature_ids):
                targets = identity[:, labels]
                beliefs, expected_pairs = propagate_beliefs(
                    model.scores(feature_ids), graph.edges, model.pairs
                )
                errors = np.tile(targets - beliefs, len(feature_ids)) * (
                    feature_ids.ravel() > 0
                )
                grad = np.stack(
                    [
                        np.bincount(feature_ids.ravel(), row, len(vocab))
                        for row in errors
                    ]
                )
                weight_grad_squares += grad**2
                model.weights[:] += learning_rate * grad / np.sqrt(weight_grad_squares)

                grad = np.stack(
                    [targets[:, a] @ targets[:, b].T for a, b in graph.edges]
                )
                grad -= expected_pairs
                grad[SKIP] += grad[SKIP].T
                pair_grad_squares += grad**2
                model.pairs[:] += learning_rate * grad / np.sqrt(pair_grad_squares)
        return model

    def numbers(self, graph: TokenGraph) -> np.ndarray:
        """Return the vocabulary index of each feature in the graph, or 0 if it is unknown."""
        indices = np.searchsorted(self.known, graph.features, "right") - 1
        return indices * (self.known[indices] == graph.features)

    def scores(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the unary score for each label (row) and variable (column)."""
        return sum(self.weights.take(feature, axis=1) for feature in feature_ids)

    def spans(
        self, graph: TokenGraph, min_belief: float
    ) -> list[tuple[int, str, int, int, float]]:
        """Return (row, kind, start, end, minimum belief) for each same-label run of chained tokens.

        Repeated mentions of a word can reinforce each other into a false positive. A label is
        therefore kept only if a path of same-label tokens leads to one whose local context
        supports it.
        """
        scores = self.scores(self.numbers(graph))
        chain_edges = [
            *graph.edges[:SKIP],
            tuple(side[:0] for side in graph.edges[SKIP]),
        ]
        local_beliefs, _ = propagate_beliefs(scores, chain_edges, self.pairs)
        beliefs, _ = propagate_beliefs(
            scores + self._cues(local_beliefs, graph), graph.edges, self.pairs
        )
        confidence = beliefs.max(axis=0)
        labels = np.where(confidence >= min_belief, beliefs.argmax(axis=0), 0)
        left, right = np.hstack(graph.edges)
        same_label = (labels[left] == labels[right]) & (labels[left] > 0)
        entities = merge_roots(
            np.arange(len(labels)), left[same_label], right[same_label]
        )
        labels *= np.isin(
            entities, entities[labels.choose(local_beliefs) >= MIN_CUE_BELIEF]
        )
        continues_span = np.zeros(len(labels) + 1, bool)
        for left, right in graph.edges[:SKIP]:
            continues_span[right] = labels[left] == labels[right]
        entity_tokens = np.flatnonzero(labels)
        first_tokens = entity_tokens[~continues_span[entity_tokens]]
        last_tokens = entity_tokens[~continues_span[entity_tokens + 1]]
        return [
            (
                int(graph.rows[first]),
                LABELS[labels[first]],
                int(graph.starts[first]),
                int(graph.ends[last]),
                round(float(confidence[first : last + 1].min()), 4),
            )
            for first, last in zip(first_tokens, last_tokens)
        ]

    def _cues(self, local_beliefs: np.ndarray, graph: TokenGraph) -> np.ndarray:
        """Return each variable's skip message from the most confident mention of the same word.

        All mentions of the word share this potential. Without it, a few mentions with no supporting
        context would outweigh the cue.
        """
        word_ids = merge_roots(np.arange(len(graph.rows)), *graph.edges[SKIP])
        confidence = local_beliefs[1:].max(axis=0)
        order = np.lexsort([-confidence, word_ids])
        best_mentions = order[np.searchsorted(word_ids[order], word_ids)]
        messages = np.log(np.exp(self.pairs[SKIP]) @ local_beliefs[:, best_mentions])
        is_other_mention = best_mentions != np.arange(len(word_ids))
        return messages * (
            is_other_mention & (confidence[best_mentions] >= MIN_CUE_BELIEF)
        )


def propagate_beliefs(
    scores: np.ndarray,
    edges: Sequence[tuple[np.ndarray, np.ndarray]],
    pair_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing until convergence. The result is exact on trees.

    A variable resends its messages only when an incoming message changes, so evidence can propagate
    any distance with little recomputation in the rest of the graph.

    Returns each variable's belief in each label, and the expected label pair counts per edge type.
    """
    potentials = np.exp(pair_scores)
    tolerance = np.sqrt(np.finfo(scores.dtype).eps)
    # Transition 2t applies to edge type t from left to right, and 2t + 1 from right to left.
    transitions = [
        matrix for potential in potentials for matrix in (potential.T, potential)
    ]
    endpoints = [side for edge in edges for side in edge]
    counts = np.array([len(side) for side in endpoints])
    opposite_sides = np.arange(len(endpoints)) ^ 1
    senders = np.concatenate(endpoints)
    transition_offsets = lengths_to_offsets(counts)
    reverse_ids = concat_ranges(transition_offsets[opposite_sides], counts)
    by_sender = np.argsort(senders)
    degrees = np.bincount(senders, minlength=scores.shape[1])
    sender_offsets = lengths_to_offsets(degrees)
    messages = np.zeros((len(scores), len(senders)), scores.dtype)
    log_beliefs = scores.copy()
    pending, update_counts = np.arange(len(senders)), np.zeros(
        len(senders), scores.dtype
    )

    def get_cavity_beliefs(message_ids: np.ndarray) -> list[np.ndarray]:
        logits = log_beliefs.take(senders[message_ids], axis=1) - messages.take(
            reverse_ids[message_ids], axis=1
        )
        return np.split(
            _softmax(logits),
            np.searchsorted(message_ids, transition_offsets[1:-1]),
            axis=1,
        )

    while len(pending):
        new_messages = np.log(
            np.hstack(
                [
                    matrix @ belief
                    for matrix, belief in zip(transitions, get_cavity_beliefs(pending))
                ]
            )
        )
        deltas = (new_messages - messages.take(pending, axis=1)) / (
            1 + update_counts[pending] // UNDAMPED_PASSES
        )
        update_counts[pending] += 1
        receivers = senders[reverse_ids[pending]]
        for message, log_belief, delta in zip(messages, log_beliefs, deltas):
            message[pending] += delta
            np.add.at(log_belief, receivers, delta)
        changed = np.unique(receivers[np.abs(deltas).max(axis=0) > tolerance])
        pending = np.sort(
            by_sender[concat_ranges(sender_offsets[changed], degrees[changed])]
        )
    cavity_beliefs = get_cavity_beliefs(np.arange(len(senders)))
    expected_pairs = [
        potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)
        for potential, left, right in zip(
            potentials, cavity_beliefs[0::2], cavity_beliefs[1::2]
        )
    ]
    return _softmax(log_beliefs), np.stack(expected_pairs)


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return exp_scores / exp_scores.sum(axis=0)


def _frequent_features(graphs: Sequence[TokenGraph]) -> np.ndarray:
    doc_features = [np.zeros(MIN_TEXTS_PER_FEATURE, np.uint64)]
    for graph in graphs:
        doc_features += map(
            np.unique,
            np.split(
                graph.features, np.flatnonzero(group_start_mask(graph.rows)), axis=1
            ),
        )
    features, doc_counts = np.unique(np.concatenate(doc_features), return_counts=True)
    return features[doc_counts >= MIN_TEXTS_PER_FEATURE]


def _hash_features(*templates: tuple[np.ndarray, ...]) -> np.ndarray:
    features = []
    for template_id, parts in enumerate(templates, 1):
        hashes = mix64(np.array([template_id], np.uint64))
        for part in parts:
            hashes = mix64(hashes + part.astype(np.uint64))
        features.append(hashes)
    return np.stack(features)
