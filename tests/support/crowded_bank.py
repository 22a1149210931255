"""Generate a small synthetic bank dataset with frequent collisions and edge cases.

Values are sampled from low-cardinality sets, so tied timestamps, duplicate rows and keys, nulls,
boundary values, month ends and blacklist snapshots that switch months all occur many times in a
few hundred rows.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import cycle
from random import Random

from tillwatch.schemas import CATEGORIES

DAYS = [date(2024, 1, 28) + timedelta(offset) for offset in range(8)]
CARDS = [f"C{number}" for number in range(8)]
ACCOUNTS = [f"A{number}" for number in range(6)]
CLIENTS = [f"K{number:02d}" for number in range(40)]
TERMINALS = ["T0", "T1", "T2", "T3", "C1", ""]
CITIES = ["Ёлкино", "ёлкино", "Ёлкино ", "Яр", ""]
PASSPORTS = ["00 01", "0001", " 0002", "0003", "00\u00a003", " ", ""]
EXPIRIES = [
    *DAYS[::2],
    *[date(2024, 2, 25) + timedelta(n) for n in (0, 1, 9, 30, 31)],
    date.max,
]


class _RandomSampler(Random):
    def pick(self, choices):
        """Return a random choice, or None with 7% probability."""
        return None if self.random() < 0.07 else self.choice(choices)

    def moment(self):
        start = datetime.combine(self.choice(DAYS), time(self.choice([0, 0, 12])))
        return start + timedelta(minutes=self.choice([-60, -10, -1, 0, 0, 20, 60]))

    def with_repeats(self, rows):
        return [*rows, *self.sample(rows, len(rows) // 8)]


def _operations(rng):
    rows = []
    for _ in range(170):
        card = CARDS[0] if rng.random() < 0.35 else rng.pick([*CARDS, "unknown"])
        timestamp = rng.moment()
        amount = rng.randrange(5, 12)
        n_attempts = rng.randrange(1, 8)
        timestamp += timedelta(hours=rng.choice([0, 0, 3, 6]))
        for attempt in range(n_attempts):
            default_result = "SUCCESS" if attempt == n_attempts - 1 else "REJECT"
            rows.append(
                {
                    "trans_id": rng.pick([f"{len(rows):04d}"] * 9 + ["0007"]),
                    "trans_date": rng.pick([timestamp]),
                    "card_num": card,
                    "oper_type": rng.pick(["PAYMENT", "WITHDRAW"]),
                    "amt": rng.choice([Decimal(amount)] * 20 + [None]),
                    "oper_result": rng.choice(
                        [default_result] * 20 + ["PENDING", "success", None]
                    ),
                    "terminal": rng.pick(TERMINALS),
                    "load_id": rng.randrange(1, 45),
                }
            )
            timestamp += timedelta(
                seconds=rng.choice([0, 1e-6, 1, 60, 60, 300, 600, 600, 3600])
            )
            amount -= rng.choice([1] * 8 + [0, -1])
    return (
        rng.with_repeats(rows)
        + [row for row in rows if row["card_num"] == CARDS[0]][:1] * 40
    )


def _add_row_numbers(id_column, rows):
    return [{id_column: number, **row} for number, row in enumerate(rows, 1)]


def _generate_terminal_snapshots(rng):
    rows, city_by_terminal = [], {}
    for file_date in DAYS[1:4] + DAYS[5:-1]:
        load_id = rng.randrange(1, 45)
        for terminal in rng.sample([*TERMINALS, *TERMINALS, None], 9):
            if terminal not in city_by_terminal or rng.random() < 0.2:
                city_by_terminal[terminal] = rng.pick(CITIES)
            rows.append(
                {
                    "load_id": load_id + rng.randrange(2),
                    "file_date": file_date,
                    "terminal_id": terminal,
                    "terminal_type": rng.pick(["POS"]),
                    "terminal_city": city_by_terminal[terminal],
                    "terminal_address": rng.choice(
                        ["street"] * 12 + ["", None, ' a;"b"\r\n\\ ']
                    ),
                }
            )
    return _add_row_numbers("row_id", rng.sample(rows, len(rows)))


def _generate_blacklist_snapshots(rng):
    rows = []
    for file_date in [
        DAYS[0] + timedelta(offset) for offset in range(-6, 14) if offset != 2
    ]:
        month = rng.choice([file_date.month] * 10 + [1, 2, 3, None])
        entry_dates = [f"{day}.{month}.2024" for day in (1, 1, "02", 29)] + [
            "31.12.2023",
            "1.2.24",
        ]
        rows += [
            {
                "load_id": rng.randrange(1, 45),
                "file_date": file_date,
                "entry_date": rng.pick(entry_dates),
                "passport": rng.pick(PASSPORTS),
            }
            for _ in range(9)
        ]
    rows.append({**rows[-1], "passport": "0001", "entry_date": "1.3.2024"})
    return _add_row_numbers("row_id", rng.sample(rows, len(rows)))


def _generate_attributes(rng):
    return {
        "account": rng.pick(ACCOUNTS),
        "valid_to": rng.pick(EXPIRIES),
        "client": rng.pick(CLIENTS[:4]),
        "last_name": rng.pick(["Ким", "ким"]),
        "first_name": rng.pick(["Саша", "Саша", "Саша", "я" * 129]),
        "patronymic": rng.choice([None, "Ильич"]),
        "passport_num": rng.pick(PASSPORTS),
        "passport_valid_to": rng.pick(EXPIRIES),
        "phone": rng.choice([None, "+0 (001)", "0001", "none"]),
        "create_dt": rng.pick(DAYS),
        "update_dt": rng.choice([None, *DAYS[:2]]),
    }


def _generate_master_table(rng, key_column, keys, ref_column, ref_values):
    """Generate one row per key, with ``ref_column`` cycling through ``ref_values``.

    Also add random rows with duplicate or null keys, and some exact duplicates.
    """
    base_rows = [
        {key_column: key, ref_column: ref} for key, ref in zip(keys, cycle(ref_values))
    ]
    extra_rows = [{key_column: key} for key in [*keys[::2], None]]
    return rng.with_repeats(
        [_generate_attributes(rng) | row for row in base_rows + extra_rows]
    )


def _generate_client_chains():
    """Generate long chains of clients linked alternately by a shared passport or phone.

    The first chain starts with a blacklisted passport.
    """
    chain = [
        {
            "client_id": client,
            "passport_num": f"9 {(index + 1) // 2}",
            "phone": f"+8-{index // 2}",
        }
        for index, client in enumerate(reversed(CLIENTS[4:]))
        if index not in (7, 30, 32)
    ]
    return [chain[0] | {"passport_num": "0001"}, *chain[1:]]


def _generate_master_changes(rng):
    keys = {
        "card": CARDS[:3],
        "account": ACCOUNTS[:4],
        "client": CLIENTS[:2],
        "other": ["x"],
    }
    templates = [
        _generate_attributes(rng) | {"account": account} for account in ACCOUNTS[:4]
    ]
    rows = []
    for _ in range(240):
        entity = rng.choice(list(keys))
        change = {
            "entity": entity,
            "entity_key": rng.pick([*keys[entity], keys[entity][0], "new"]),
            "changed_at": rng.choice([rng.moment()] * 20 + [datetime(1900, 1, 1)]),
            "is_deleted": rng.random() < 0.2,
        }
        rows.append(rng.choice(templates) | change)
    return _add_row_numbers("change_id", rng.with_repeats(rows))


def _staged(rng):
    timestamps = [f"2024-{day} 02:30:00" for day in ("03-10", "02-30", "2-1", "01-31")]
    amounts = ["1,005", " -2.5 ", "1 000", "9999999999999999,995", "1e3", "+7", ",5"]
    return {
        "branch": rng.choice("abc"),
        "file_date": rng.choice(DAYS),
        "transaction_id": rng.pick(["007", "x" * 257]),
        "transaction_date": rng.pick(timestamps),
        "amount": rng.pick(amounts),
    }


def _load(rng):
    category = rng.choice([*CATEGORIES * 4, "Terminals"])
    file_date = rng.choice(DAYS[1:6])
    return {
        "branch": rng.choice("ab"),
        "file_name": f"{category}_{file_date:%d%m%Y}",
        "category_type": category,
        "file_create_dt": file_date,
        "process_dt": rng.moment(),
    }


def generate_bank_tables(seed):
    """Return generated rows keyed by table name. Output is deterministic for a given seed."""
    rng = _RandomSampler(seed)
    runs = [
        {"report_period": day, "process_dt": rng.moment()}
        for day in DAYS[::2] + DAYS[:1]
    ]
    return {
        "card_transactions": _operations(rng),
        "terminal_snapshots": _generate_terminal_snapshots(rng),
        "blacklist_snapshots": _generate_blacklist_snapshots(rng),
        "cards": _generate_master_table(rng, "card_num", CARDS, "account", ACCOUNTS),
        "accounts": _generate_master_table(
            rng, "account", ACCOUNTS[:-1], "client", CLIENTS
        ),
        "bank_clients": _generate_master_table(
            rng, "client_id", CLIENTS[:4], "passport_num", PASSPORTS
        )
        + _generate_client_chains(),
        "master_changes": _generate_master_changes(rng),
        "staged_transactions": _add_row_numbers(
            "row_id", [_staged(rng) for _ in range(60)]
        ),
        "load_registry": _add_row_numbers("load_id", [_load(rng) for _ in range(40)]),
        "report_runs": _add_row_numbers("run_id", runs),
        "fraud_labels": [
            {"trans_id": f"{number:04d}", "is_fraud": rng.random() < 0.3}
            for number in range(1, 900, 3)
        ],
    }
