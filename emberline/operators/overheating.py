"""An overheating alarm, which also serves as an example of writing a `KeyedProcess`."""

from collections.abc import Iterator

from pyspark.sql.functions import col

from emberline.operators.keyed_process import KeyContext, KeyedProcess


def overheating_alarm(threshold: float, interval: int) -> KeyedProcess:
    """Raise an alarm when a sensor stays above `threshold` for `interval`; clear it on recovery.

    Each output row has the `kind` of change, the `seq` of the triggering reading, and `alert_ts`.
    """

    def on_reading(ctx: KeyContext, reading) -> Iterator[tuple]:
        if reading.temperature > threshold:
            if not ctx.state:
                ctx.state.update(
                    seq=reading.seq, due=reading.ts + interval, is_raised=False
                )
                ctx.set_timer(ctx.state["due"])
        elif ctx.state:
            if ctx.state["is_raised"]:
                yield "cleared", reading.seq, reading.ts
            ctx.delete_timer(ctx.state["due"])
            ctx.state.clear()

    def on_timer(ctx: KeyContext, timestamp: int) -> Iterator[tuple]:
        ctx.state["is_raised"] = True
        yield "raised", ctx.state["seq"], timestamp

    return KeyedProcess(
        inputs=["seq", "ts", "temperature"],
        result="kind string, seq bigint, alert_ts bigint",
        on_row=on_reading,
        on_timer=on_timer,
        resets=col("temperature") <= threshold,
    )
