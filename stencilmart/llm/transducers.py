"""Deterministic weighted transducers, their composition, and a grammar for abusive clauses.

A transducer reads one label per word and emits one label. Weights are log-odds, so they are
additive along a path and across composed transducers. Every clause begins in the start state.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class Label(IntEnum):
    """A word's category in the grammar. The two attack labels are emitted only by transducers.

    ``VICTIM`` is an object pronoun that may precede its verb, as in "te tuer".
    """

    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    CONTRAST = 7
    REPORT = 8
    VICTIM = 9
    ATTACK = 10
    GRAVE_ATTACK = 11


Arc = tuple[Hashable, Label, float]
"""A transition's next state, output label and weight."""

_ATTACK_WEIGHTS = {Label.ATTACK: 1.0, Label.GRAVE_ATTACK: 2.0}
_TARGETED_WEIGHT = 1.0
_NEGATION_DISCOUNT = 0.9
_REPORTED_SPEECH_DISCOUNT = 0.8
_PROXIMITY_WINDOW = 2
_NEGATION_WINDOW = 4
_TARGET_WINDOW = 3


@dataclass(frozen=True)
class Transducer:
    """A transition table, ``arcs[state][label]``. State 0 is initial and all states are final."""

    arcs: tuple[tuple[tuple[int, int, float], ...], ...]

    @classmethod
    def build(
        cls, start: Hashable, transition: Callable[[Hashable, Label], Arc]
    ) -> Transducer:
        """Build the table for all states reachable from ``start`` through ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            row = []
            for label in Label:
                next_state, output_label, weight = transition(state, label)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                row.append((state_ids[next_state], int(output_label), weight))
            arcs.append(tuple(row))
        return cls(tuple(arcs))

    def compose(self, other: Transducer) -> Transducer:
        """Return a single transducer equivalent to applying ``other`` to this one's output."""

        def transition(state_pair: tuple[int, int], label: Label) -> Arc:
            first_state, first_output, first_weight = self.arcs[state_pair[0]][label]
            second_state, second_output, second_weight = other.arcs[state_pair[1]][
                first_output
            ]
            return (
                (first_state, second_state),
                Label(second_output),
                first_weight + second_weight,
            )

        return Transducer.build((0, 0), transition)

    def weigh(self, labels: Iterable[int], confidences: Iterable[float]) -> float:
        """Return a clause's path weight, scaling each arc by the confidence of its word's label."""
        state, total = 0, 0.0
        for label, confidence in zip(labels, confidences):
            state, _, weight = self.arcs[state][label]
            total += weight * confidence
        return total


def _attack_arc(state: Hashable, grave: bool) -> Arc:
    label = Label.GRAVE_ATTACK if grave else Label.ATTACK
    return state, label, _ATTACK_WEIGHTS[label]


def _insult_transition(intensified: bool, label: Label) -> Arc:
    """Label an insult as an attack, or as a grave attack if it follows an intensifier."""
    if label == Label.INSULT:
        return _attack_arc(False, grave=intensified)
    return label == Label.INTENSIFIER, label, 0.0


def _threat_transition(state: tuple[bool, int, int], label: Label) -> Arc:
    """Emit an attack for violence just before a target or near a victim; grave after an intent."""
    has_intent, violence_scope, victim_scope = state
    if (label in (Label.TARGET, Label.VICTIM) and violence_scope) or (
        label == Label.VIOLENCE and victim_scope
    ):
        return _attack_arc((has_intent, 0, 0), grave=has_intent)
    violence_scope = (
        _PROXIMITY_WINDOW if label == Label.VIOLENCE else max(violence_scope - 1, 0)
    )
    victim_scope = _TARGET_WINDOW if label == Label.VICTIM else max(victim_scope - 1, 0)
    return (
        (has_intent or label == Label.INTENT, violence_scope, victim_scope),
        label,
        0.0,
    )


def _negation_transition(scope: int, label: Label) -> Arc:
    """Discount an attack shortly after a negation, unless a contrast word comes between them."""
    if label == Label.NEGATION:
        return _NEGATION_WINDOW, label, 0.0
    if scope and label in _ATTACK_WEIGHTS:
        return scope - 1, Label.OTHER, -_NEGATION_DISCOUNT * _ATTACK_WEIGHTS[label]
    return 0 if label == Label.CONTRAST else max(scope - 1, 0), label, 0.0


def _reported_speech_transition(reporting: bool, label: Label) -> Arc:
    """Discount an attack in reported speech, since it is not the author's own."""
    if reporting and label in _ATTACK_WEIGHTS:
        return True, Label.OTHER, -_REPORTED_SPEECH_DISCOUNT * _ATTACK_WEIGHTS[label]
    return label == Label.REPORT or (reporting and label != Label.CONTRAST), label, 0.0


def _target_transition(state: tuple[bool, int], label: Label) -> Arc:
    """Add weight to an attack if a target appears earlier in the clause or just after the attack."""
    has_target, attack_scope = state
    if label in _ATTACK_WEIGHTS:
        return (
            (has_target, 0 if has_target else _PROXIMITY_WINDOW),
            label,
            _TARGETED_WEIGHT * has_target,
        )
    if label == Label.TARGET:
        return (True, 0), label, _TARGETED_WEIGHT * bool(attack_scope)
    return (has_target, max(attack_scope - 1, 0)), label, 0.0


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, negation, reported-speech and target transducers into one."""
    cascade = [
        Transducer.build(False, _insult_transition),
        Transducer.build((False, 0, 0), _threat_transition),
        Transducer.build(0, _negation_transition),
        Transducer.build(False, _reported_speech_transition),
        Transducer.build((False, 0), _target_transition),
    ]
    return reduce(Transducer.compose, cascade)
