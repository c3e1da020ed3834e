"""Python workers serve all operators in turn and must not keep the tables of each."""

import base64
import weakref

from bytetally.llm import byte_pairs, decontamination, worker_tables

TOKENS = [bytes([b]) for b in range(256)] + [b"ab"]
RANKS = "\n".join(f"{base64.b64encode(token).decode()} {rank}" for rank, token in enumerate(TOKENS))


def test_tables_make_room_for_those_of_another_operator():
    templates = weakref.ref(decontamination._templates())
    assert decontamination._templates() is templates()
    codec = weakref.ref(byte_pairs._codec(RANKS, byte_pairs.SPLIT_PATTERN))
    assert templates() is None
    assert byte_pairs._codec(RANKS, byte_pairs.SPLIT_PATTERN) is codec()
    assert codec().encode(["abc"])[0].tolist() == [256, 99]
    worker_tables.release()
    assert codec() is None
