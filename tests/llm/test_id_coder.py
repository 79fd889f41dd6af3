import numpy as np
import pytest

from linkmass.llm.id_coder import decode_segment, encode_segment, shares


def trip(ids, docs=3):
    ids = np.array(ids, np.uint32)
    sizes = np.diff(np.linspace(0, len(ids), docs + 1).astype(int))
    data = b"front" + encode_segment(np.arange(docs) - 1, sizes, ids) + b"rest"
    found = decode_segment(data, 5)
    assert found[0].tolist() == list(range(-1, docs - 1)) and found[1].tolist() == sizes.tolist()
    assert np.array_equal(found[2], ids) and found[3] == len(data) - 4
    return len(data)


def test_round_trips():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [0, 2**32 - 1], [5] * 5000, rng.integers(0, 49408, 30_000), rng.zipf(1.3, 700_000) % 40_000):
        trip(ids)


def test_repeats_cost_little():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 50_000, 300)
    assert trip(np.tile(words, 200)) < 60_000 * 0.9


def test_shares_have_the_whole_sum():
    for counts in ([1], [1] * 300_000, [10**9, *[1] * 200_000], [3, 5, 9]):
        scaled, bits = shares(np.array(counts))
        assert scaled.sum() == 1 << bits and scaled.min() >= 1


def test_damage_is_reported():
    data = bytearray(encode_segment(np.array([1]), np.array([900]), np.arange(900, dtype=np.uint32)))
    data[-700] ^= 1  # a deliberately corrupted bit
    with pytest.raises(ValueError):
        decode_segment(bytes(data))
    with pytest.raises(ValueError):
        decode_segment(bytes(data[:-1]))
