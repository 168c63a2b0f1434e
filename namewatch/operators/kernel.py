"""NumPy kernel of the character-level recurrent classifier.

Runs inside Python workers on Arrow batches.  Names are encoded straight
from the Arrow string buffers, rows are sorted by length so that each time
step multiplies only the names still running, and the one-hot input is a
row lookup into the stacked gate matrix rather than a matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from namewatch.functions.names import ALPHABET, MAX_LEN, VOCAB

_LUT = np.zeros(256, dtype=np.int8)
for _i, _ch in enumerate(ALPHABET):
    _LUT[ord(_ch)] = _i + 1


def encode_strings(arr: pa.Array, max_len: int = MAX_LEN) -> tuple[np.ndarray, np.ndarray]:
    """Tokens ``(B, max_len)`` and ``seq_len`` of an Arrow string array.

    NULL counts as empty.  ``seq_len`` is the 1-based position of the last
    non-zero token, at least 1.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.type != pa.large_string():
        arr = arr.cast(pa.large_string())
    n = len(arr)
    tokens = np.zeros((n, max_len), dtype=np.int8)
    if n:
        bufs = arr.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset: arr.offset + n + 1]
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        lengths = np.minimum(np.diff(offsets), max_len)
        if arr.null_count:
            lengths = np.where(arr.is_null().to_numpy(zero_copy_only=False), 0, lengths)
        total = int(lengths.sum())
        if total:
            rows = np.repeat(np.arange(n), lengths)
            pos = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            tokens[rows, pos] = _LUT[data[np.repeat(offsets[:-1], lengths) + pos]]
    nz = tokens != 0
    last = np.where(nz.any(axis=1), max_len - np.argmax(nz[:, ::-1], axis=1), 1)
    return tokens, last.astype(np.int32)


def clamp(x: np.ndarray, limit: float) -> np.ndarray:
    """Clamp ``x`` to ``[-limit, limit]`` in place (NaN stays NaN); cheaper
    than ``np.clip`` on the small arrays of one recurrence step."""
    np.minimum(x, limit, out=x)
    np.maximum(x, -limit, out=x)
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


class Weights:
    """Unpacked, stacked weights: gates in the order forget, input, output,
    candidate; input columns 0-39 take the token, 40.. the previous h."""

    def __init__(self, W: np.ndarray, b: np.ndarray, Wy: np.ndarray, by: np.ndarray,
                 cell_clip: float | None = 10.0):
        self.H = W.shape[0] // 4
        self.W, self.b, self.Wy, self.by = W, b, Wy, by
        self.Wx = np.ascontiguousarray(W[:, :VOCAB].T)  # (40, 4H) token rows
        self.Wx[0] = 0.0                                 # token 0 is an all-zero input
        self.WhT = np.ascontiguousarray(W[:, VOCAB:].T)  # (H, 4H)
        self.cell_clip = cell_clip


ROWS_AT_ONCE = 256
"""Names read together when only their last states are wanted: as many as stay in a core's cache."""


def last_states(tokens: np.ndarray, lengths: np.ndarray, w: Weights) -> np.ndarray:
    """Final hidden states ``(B, H)``, of names in any order.

    Arrays begin with the gate, so that each gate of all names is a single run of memory."""
    H, out = w.H, np.empty((len(tokens), w.H))
    by_gate = lambda x: np.ascontiguousarray(x.reshape(-1, 4, H).transpose(1, 0, 2))
    inputs, recurrent, bias = by_gate(w.Wx), by_gate(w.WhT), by_gate(w.b)
    order = np.argsort(-lengths, kind="stable")
    for rows in (order[i:i + ROWS_AT_ONCE] for i in range(0, len(order), ROWS_AT_ONCE)):
        L, tok = lengths[rows], np.ascontiguousarray(tokens[rows].T).astype(np.intp)
        h, c = np.zeros((2, len(rows), H))
        for t, n in enumerate(np.searchsorted(-L, -np.arange(L[0]), side="left")):
            a = inputs.take(tok[t, :n], axis=1)
            a += h[:n] @ recurrent
            a += bias
            clamp(a, 20.0)
            gates = a[:3]
            np.negative(gates, gates)
            np.exp(gates, gates)
            gates += 1.0
            np.reciprocal(gates, gates)
            np.tanh(a[3], a[3])
            c[:n] *= a[0]
            c[:n] += a[1] * a[3]
            if w.cell_clip is not None:
                clamp(c[:n], w.cell_clip)
            np.multiply(a[2], np.tanh(c[:n]), h[:n])
        out[rows] = h
    return out


def run_forward(tokens: np.ndarray, lengths: np.ndarray, w: Weights, keep: bool = False):
    """Run the recurrence; return final hidden states ``(B, H)``.

    With ``keep`` also return per-step histories (time-major) for
    backpropagation: gate activations, cell states and previous hidden
    states.
    """
    if not keep:
        return last_states(tokens, lengths, w)
    B, H = tokens.shape[0], w.H
    order = np.argsort(-lengths, kind="stable")
    tok = tokens[order]
    L = lengths[order]
    steps = int(L.max()) if B else 0
    # active[t] = number of rows with L > t; they are a prefix, as L is sorted descending
    active = np.searchsorted(-L, -np.arange(steps), side="left")
    h = np.zeros((B, H))
    c = np.zeros((B, H))
    hist = {
        "gates": np.zeros((steps, B, 4 * H)),
        "c": np.zeros((steps, B, H)),
        "c_prev": np.zeros((steps, B, H)),
        "h_prev": np.zeros((steps, B, H)),
        "tok": np.zeros((steps, B), dtype=np.int64),
    }
    for t in range(steps):
        n = int(active[t])
        z = w.Wx[tok[:n, t]] + h[:n] @ w.WhT + w.b
        clamp(z, 20.0)
        a = np.empty_like(z)
        a[:, : 3 * H] = sigmoid(z[:, : 3 * H])
        a[:, 3 * H:] = np.tanh(z[:, 3 * H:])
        f, i, o, g = a[:, :H], a[:, H:2 * H], a[:, 2 * H:3 * H], a[:, 3 * H:]
        c_new = f * c[:n] + i * g
        if w.cell_clip is not None:
            clamp(c_new, w.cell_clip)
        hist["gates"][t, :n] = a
        hist["c_prev"][t, :n] = c[:n]
        hist["c"][t, :n] = c_new
        hist["h_prev"][t, :n] = h[:n]
        hist["tok"][t, :n] = tok[:n, t]
        c[:n] = c_new
        h[:n] = o * np.tanh(c_new)
    out = np.empty_like(h)
    out[order] = h
    return out, hist, order


def head_logits(h: np.ndarray, w: Weights) -> np.ndarray:
    return h @ w.Wy.T + w.by


def softmax(logits: np.ndarray) -> np.ndarray:
    """Max-shifted softmax; rows whose exponential sum is not finite and
    positive fall back to uniform."""
    with np.errstate(invalid="ignore", over="ignore"):
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        s = e.sum(axis=1, keepdims=True)
        ok = np.isfinite(s) & (s > 0)
        p = np.where(ok, e / np.where(ok, s, 1.0), 1.0 / logits.shape[1])
    return p


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    m = logits.max(axis=1, keepdims=True)
    return (m + np.log(np.exp(logits - m).sum(axis=1, keepdims=True)))[:, 0]


def list_array(values: np.ndarray) -> pa.Array:
    """A ``(B, k)`` matrix as an Arrow list<double> array."""
    b, k = values.shape
    offsets = pa.array(np.arange(0, b * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), type=pa.float64()))


def unique_strings(arr: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct values of a batch and the index of each row's value, so that
    a name repeated in a batch is scored once."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    enc = arr.fill_null("").dictionary_encode()
    return enc.dictionary, enc.indices.to_numpy(zero_copy_only=False)


_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def keyed_uniform_np(seed: int, epoch: int, steps: np.ndarray, width: int) -> np.ndarray:
    """Uniform draws ``(len(steps), width)`` determined by (seed, epoch,
    step, unit), so a retried task draws the same dropout masks."""
    with np.errstate(over="ignore"):
        base = _mix64(np.uint64(seed & 0xFFFFFFFF) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(epoch))
        x = base ^ _mix64(steps.astype(np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03)
                          + np.arange(width, dtype=np.uint64)[None, :])
        return (_mix64(x) >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def dropout_keep(seed: int, epoch: int, steps: np.ndarray, width: int, rate: float) -> np.ndarray | None:
    """Inverted-dropout multipliers: 0 with probability ``rate``, else
    ``1 / (1 - rate)``."""
    if rate <= 0:
        return None
    u = keyed_uniform_np(seed, epoch, steps, width)
    return np.where(u >= rate, 1.0 / (1.0 - rate), 0.0)


def example_gradients(tokens: np.ndarray, lengths: np.ndarray, labels: np.ndarray, w: Weights,
                      profile: str = "truncated", keep: np.ndarray | None = None,
                      truncate: int = 15, clip: float = 1.0, loss_guard: float = 1e6) -> dict:
    """Clipped per-example gradients of a batch, summed over used examples.

    ``truncated``: head gradients and the gradient passed back are clamped
    elementwise to +-clip; backpropagation runs over the last
    ``min(truncate, seq_len)`` steps (the cell clamp's derivative ignored);
    the recurrent gradients are divided by that count and their joint L2
    norm capped at ``clip``.  ``full``: all steps, no division, one L2 cap
    over every parameter, with the gate bias counted twice (it stands for two
    biases) and its step doubled.  Examples whose loss is not a number or
    exceeds ``loss_guard`` contribute nothing.

    Returns the summed gradients (``W``, ``b``, ``Wy``, ``by``) and, in input
    order, ``loss``, ``prediction``, ``used`` and ``max_hidden``.
    """
    truncated = profile == "truncated"
    B, H = len(labels), w.H
    V = VOCAB
    order = np.argsort(-lengths, kind="stable")
    tok_in, L, y = tokens[order], lengths[order], labels[order]
    kp = keep[order] if keep is not None else None
    h, hist, _ = run_forward(tok_in, L, w, keep=True)
    hd = h * kp if kp is not None else h
    logits = head_logits(hd, w)
    ar = np.arange(B)
    with np.errstate(invalid="ignore", over="ignore"):
        loss = log_sum_exp(logits) - logits[ar, y]
    pred = np.argmax(logits, axis=1)
    used = ~np.isnan(loss) & (loss <= loss_guard)
    d = softmax(logits)
    d[ar, y] -= 1.0
    d[~used] = 0.0
    gWy = d[:, :, None] * hd[:, None, :]
    gby = d.copy()
    back = d @ w.Wy
    if truncated:
        clamp(gWy, clip)
        clamp(gby, clip)
        clamp(back, clip)
    if kp is not None:
        back = back * kp
    if truncated:
        clamp(back, clip)
    K = np.minimum(truncate, L) if truncated else L.copy()
    steps = int(K.max()) if B else 0
    # per-step gate gradients, previous hidden states and input tokens; the
    # weight gradients are formed from them in one pass after the loop
    dzs = np.zeros((steps, B, 4 * H))
    hps = np.zeros((steps, B, H))
    tks = np.zeros((steps, B), dtype=np.int64)
    dh, dc = back, np.zeros((B, H))
    Wh = w.W[:, V:]
    for j in range(steps):
        act = j < K
        t = np.where(act, L - 1 - j, 0)
        a = hist["gates"][t, ar]
        f, i, o, g = a[:, :H], a[:, H:2 * H], a[:, 2 * H:3 * H], a[:, 3 * H:]
        c, cp = hist["c"][t, ar], hist["c_prev"][t, ar]
        hps[j], tks[j] = hist["h_prev"][t, ar], hist["tok"][t, ar]
        tc = np.tanh(c)
        dct = dh * o * (1.0 - tc * tc) + dc
        dz = dzs[j]
        dz[:, :H] = dct * cp * f * (1.0 - f)
        dz[:, H:2 * H] = dct * g * i * (1.0 - i)
        dz[:, 2 * H:3 * H] = dh * tc * o * (1.0 - o)
        dz[:, 3 * H:] = dct * i * (1.0 - g * g)
        dz[~act] = 0.0
        dh = dz @ Wh
        dc = dct * f
        dc[~act] = 0.0
    gb = dzs.sum(axis=0)
    gW = np.empty((B, 4 * H, V + H))
    gW[:, :, V:] = np.einsum("kbi,kbj->bij", dzs, hps)
    one_hot = ((tks[:, :, None] == np.arange(V)) & (tks > 0)[:, :, None]).astype(np.float64)
    gW[:, :, :V] = np.einsum("kbi,kbv->biv", dzs, one_hot)
    if truncated:
        gW /= K[:, None, None]
        gb /= K[:, None]
        norm = np.sqrt((gW ** 2).sum(axis=(1, 2)) + (gb ** 2).sum(axis=1))
    else:
        norm = np.sqrt((gW ** 2).sum(axis=(1, 2)) + 2.0 * (gb ** 2).sum(axis=1)
                       + (gWy ** 2).sum(axis=(1, 2)) + (gby ** 2).sum(axis=1))
    scale = np.where(norm > clip, clip / np.where(norm > 0, norm, 1.0), 1.0) * used
    gW *= scale[:, None, None]
    gb *= scale[:, None]
    if not truncated:
        gWy *= scale[:, None, None]
        gby *= scale[:, None]
        gb *= 2.0
    unsort = np.empty_like(order)
    unsort[order] = ar
    return {
        "W": gW.sum(axis=0), "b": gb.sum(axis=0), "Wy": gWy.sum(axis=0), "by": gby.sum(axis=0),
        "loss": loss[unsort], "prediction": pred[unsort], "used": used[unsort],
        "max_hidden": np.abs(h).max(axis=1)[unsort],
    }
