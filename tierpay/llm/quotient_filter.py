"""A counting quotient filter with vectorised build, merge and read operations.

A fingerprint's high bits, its *quotient*, select a slot, and only the *remainder* is stored. The
remainders of a quotient form a sorted *run*, which starts at that slot or is shifted right by
earlier runs. Remainders that occur more than once are followed by the digits of their count
(Pandey et al., "A general-purpose counting filter", 2017).

Scanning the slots from left to right recovers every fingerprint in sorted order, so filters of any
size merge losslessly. A fingerprint with a billion occurrences takes only a few slots.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tierpay.llm.text import mark_group_starts, concat_ranges

_HEADER_FORMAT = "<BBQ"
_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray  # whether a slot's index is the quotient of some fingerprint
    ends_run: np.ndarray  # whether a slot is the last of a run
    is_digit: np.ndarray  # whether a slot holds part of a count
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> QuotientFilter:
        """Build a filter that counts fingerprints of width ``bits``, from 2 to 62."""
        return cls.of_counts(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing their counts. Growing moves remainder bits to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # A stable sort takes advantage of each filter's entries already being sorted.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(mark_group_starts(fingerprints[order]))
        totals = np.add.reduceat(counts[order], group_starts)
        return cls.of_counts(fingerprints[order[group_starts]], totals, filters[0].bits)

    @classmethod
    def from_bytes(cls, packed: bytes) -> QuotientFilter:
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, packed
        )
        body = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        flag_bytes, slot_bytes = np.split(body, [num_slots * 3 // 8])
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, : len(slot_bytes) // num_slots] = slot_bytes.reshape(num_slots, -1)
        flags = np.unpackbits(flag_bytes).view(bool).reshape(3, num_slots)
        return cls(quotient_bits, remainder_bits, *flags, slots.view("<i8").ravel())

    @property
    def bits(self) -> int:
        return self.quotient_bits + self.remainder_bits

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        flag_bytes = np.packbits([self.occupied, self.ends_run, self.is_digit])
        slots = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        return (
            header
            + flag_bytes.tobytes()
            + slots[:, : (self.remainder_bits + 7) // 8].tobytes()
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints and their counts."""
        # The n-th occupied quotient corresponds to the n-th run end.
        quotients = np.flatnonzero(self.occupied)
        run_ends = np.flatnonzero(self.ends_run) + 1
        run_starts = np.maximum(quotients, np.append(0, run_ends)[:-1])
        used_slots = concat_ranges(run_starts, run_ends - run_starts)
        values = self.slots[used_slots]
        entry_starts = np.flatnonzero(~self.is_digit[used_slots])
        exponents = concat_ranges(-1, np.diff(entry_starts, append=len(used_slots)))
        count_terms = np.where(
            exponents < 0, 1, values << exponents.clip(0) * self.remainder_bits
        )
        high_bits = (
            quotients.repeat(run_ends - run_starts)[entry_starts] << self.remainder_bits
        )
        return high_bits | values[entry_starts], np.add.reduceat(
            count_terms, entry_starts
        )

    @classmethod
    def of_counts(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter from sorted distinct fingerprints and their counts."""
        min_slots = len(counts) + np.count_nonzero(counts > 1)
        quotient_bits = min(int(min_slots / _MAX_LOAD_FACTOR).bit_length(), bits - 1)
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        widths = 1 + sum(
            (counts - 1) >> shift > 0 for shift in range(0, 63, remainder_bits)
        )
        offsets = np.cumsum(widths) - widths
        entry_starts = offsets + np.maximum.accumulate(quotients - offsets)
        digit_slots = concat_ranges(entry_starts + 1, widths - 1)
        exponents = concat_ranges(0, widths - 1)

        num_slots = (
            (np.max(entry_starts + widths, initial=1 << quotient_bits) + 7) // 8 * 8
        )
        (occupied, ends_run, is_digit), slots = np.zeros(
            (3, num_slots), bool
        ), np.zeros(num_slots, np.int64)
        occupied[quotients] = is_digit[digit_slots] = True
        ends_run[
            (entry_starts + widths - 1)[np.roll(mark_group_starts(quotients), -1)]
        ] = True
        slots[entry_starts] = fingerprints & mask
        slots[digit_slots] = (counts - 1).repeat(
            widths - 1
        ) >> exponents * remainder_bits & mask
        return cls(quotient_bits, remainder_bits, occupied, ends_run, is_digit, slots)
