"""All-to-all exchange of lists between blocks, without a row count that is quadratic in the number of blocks.

A message is the data from one sender to one receiver, and each row is a packet of messages. With few blocks, each
message is sent directly in its own packet. With more, packets are relayed through a butterfly network: each hop
resolves one digit of the receiver's id, so no block or relay sends more than ``FAN_OUT`` rows, and each relay
handles about as much data as one block sends.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payladder.llm import arrays
from payladder.llm.workers import map_tasks

FAN_OUT = 512
# Header columns that precede a packet's payload. ``block`` is the next hop: either the receiver or a relay.
ENVELOPE_SCHEMA = (
    "block int, receivers array<int>, senders array<int>, sizes array<int>"
)

_MESSAGE_COLUMNS = ("receivers", "senders", "sizes")


@dataclass(frozen=True)
class BlockRouter:
    """Routes packets in ``hops`` steps between blocks whose ids have ``hops`` digits in base ``radix``."""

    radix: int
    hops: int

    @classmethod
    def between(cls, num_blocks: int) -> BlockRouter:
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_blocks)
        return cls(next(radix for radix in count(1) if radix**hops >= num_blocks), hops)

    def post(
        self, sender: int, receivers: np.ndarray, **payload: np.ndarray
    ) -> pa.Table:
        """Build the first-hop packets that send each ``payload`` element from ``sender`` to its receiver."""
        return self._parcels(
            1, receivers, np.full(len(receivers), sender, np.int32), payload
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Forward ``packets`` through the remaining hops, until each one's ``block`` is the receiver of all its messages."""
        for hop in range(2, self.hops + 1):
            packets = map_tasks(
                [packets],
                "block",
                self.radix**self.hops,
                partial(self.relay, hop),
                packets.schema,
            )
        return packets

    def relay(self, hop: int, packets: pa.Table) -> pa.Table:
        payload = {
            name: opened(packets, name)
            for name in packets.column_names
            if name not in ("block", *_MESSAGE_COLUMNS)
        }
        return self._parcels(
            hop,
            get_addresses(packets, "receivers"),
            get_addresses(packets, "senders"),
            payload,
        )

    def _parcels(
        self, hop: int, receivers: np.ndarray, senders: np.ndarray, payload: dict
    ) -> pa.Table:
        modulus = self.radix ** (self.hops - hop)
        next_hops = (receivers - receivers % modulus + senders % modulus).astype(
            np.int32
        )
        order = next_hops.argsort(kind="stable")
        next_hops = next_hops[order]
        receivers = receivers[order]
        senders = senders[order]
        packet_offsets = arrays.run_offsets(next_hops)
        message_offsets = arrays.run_offsets(receivers, senders)
        headers = np.array(
            [
                receivers[message_offsets[:-1]],
                senders[message_offsets[:-1]],
                np.diff(message_offsets),
            ],
            np.int32,
        )
        header_offsets = message_offsets.searchsorted(packet_offsets)
        return pa.table(
            {
                "block": next_hops[packet_offsets[:-1]],
                **{
                    name: arrays.list_array(values, header_offsets)
                    for name, values in zip(_MESSAGE_COLUMNS, headers, strict=True)
                },
                **{
                    name: arrays.list_array(values[order], packet_offsets)
                    for name, values in payload.items()
                },
            }
        )


def opened(packets: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column of ``packets`` into a single array."""
    return arrays.list_view(packets[column])[0]


def get_addresses(packets: pa.Table, address_column: str) -> np.ndarray:
    """Expand the ``receivers`` or ``senders`` column to one block id per payload element."""
    return opened(packets, address_column).repeat(opened(packets, "sizes"))
