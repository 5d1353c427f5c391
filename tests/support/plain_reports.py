"""Pure-Python reference implementations of the temporal and name-matching reports, independent of the Spark operators."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256
from itertools import groupby
from unicodedata import category

import pyarrow.parquet as pq

from tests.support.brute_force import FOOTER

ACTION_KEY = (
    "document_number",
    "subaward_number",
    "subaward_action_date",
    "subaward_amount",
    "subawardee_name",
)
ENTRY_COLUMNS = ("line_id", "document_number", "obligation_date", "obligated_amount")


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def get_values(row, columns):
    return tuple(row[column] for column in columns)


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            get_values(row, columns) if len(columns) > 1 else row[columns[0]]
        ].append(row)
    return groups


def drop_nulls(rows, *columns):
    return [row for row in rows if None not in get_values(row, columns)]


def sum_amounts(rows, column):
    return sum((row[column] or 0 for row in rows), Decimal(0))


def merged_lines(folder):
    lines = drop_nulls(read(folder, "obligations"), "document_number")
    first_line_by_key = {}
    for line in sorted(
        lines, key=lambda line: (line["source_extract"] != "HL", line["line_id"])
    ):
        first_line_by_key.setdefault(
            get_values(line, sorted(line.keys() - {"line_id", "source_extract"})), line
        )
    return sorted(first_line_by_key.values(), key=lambda line: line["line_id"])


def officers_in_force(folder):
    lines = drop_nulls(
        read(folder, "obligations"),
        "document_number",
        "obligation_date",
        "cor_aor_name",
    )
    officer_changes = {}
    for award, award_lines in group_by(
        sorted(lines, key=lambda line: line["line_id"]), "document_number"
    ).items():
        daily_officers = sorted(
            {
                line["obligation_date"]: line["cor_aor_name"] for line in award_lines
            }.items()
        )
        officer_changes[award] = [
            next(period)
            for _, period in groupby(daily_officers, key=lambda entry: entry[1])
        ]
    for row in read(folder, "subawards"):
        action_date, reported_officer = row["subaward_action_date"], row["cor_aor_name"]
        prior_changes = [
            change
            for change in officer_changes.get(row["document_number"], [])
            if action_date and change[0] <= action_date
        ]
        valid_from, officer = max(prior_changes, default=(None, None))
        yield *get_values(row, ACTION_KEY), reported_officer, officer, valid_from, (
            None if None in (reported_officer, officer) else reported_officer != officer
        )


def running_balances(folder):
    for lines in group_by(merged_lines(folder), "document_number").values():
        balance = Decimal(0)
        for row_no, line in enumerate(lines, 1):
            balance += line["obligated_amount"] or 0
            yield *get_values(line, ENTRY_COLUMNS), row_no, balance, balance < 0


def current_subawards(folder):
    def version_key(row):
        return [
            (value is not None, value or 0)
            for value in get_values(row, ("subaward_action_date", "subaward_amount"))
        ]

    key_columns = ("document_number", "subaward_number")
    return [
        max(rows, key=version_key)
        for rows in group_by(
            drop_nulls(read(folder, "subawards"), *key_columns), *key_columns
        ).values()
    ]


def allocate_fifo(demands, supplies):
    """Allocate supplies to demands in FIFO order, yielding ``(demand row, supply row, allocated amount)``.

    Both inputs are ``(row, amount)`` pairs. Unmet demand is yielded with None as the supply row.
    """
    supply_stack = [
        [row, amount] for row, amount in reversed(supplies) if (amount or 0) > 0
    ]
    for demand, remaining in demands:
        while (remaining or 0) > 0 and supply_stack:
            allocated = min(remaining, supply_stack[-1][1])
            yield demand, supply_stack[-1][0], allocated
            remaining, supply_stack[-1][1] = (
                remaining - allocated,
                supply_stack[-1][1] - allocated,
            )
            if not supply_stack[-1][1]:
                supply_stack.pop()
        if (remaining or 0) > 0:
            yield demand, None, remaining


def funding_sources(folder):
    def sort_by_date(entries):
        return sorted(
            entries,
            key=lambda entry: entry[0].get(
                "obligation_date", entry[0].get(ACTION_KEY[2])
            )
            or date.max,
        )

    lines_by_award = group_by(
        drop_nulls(merged_lines(folder), "obligated_amount"), "document_number"
    )
    subawards = sorted(
        current_subawards(folder), key=lambda row: row["subaward_number"]
    )
    for award, award_subawards in group_by(subawards, "document_number").items():
        inflows = [(line, line["obligated_amount"]) for line in lines_by_award[award]]
        outflows = [(line, -amount) for line, amount in inflows] + [
            (row, row["subaward_amount"]) for row in award_subawards
        ]
        for row, line, allocated in allocate_fifo(
            sort_by_date(outflows), sort_by_date(inflows)
        ):
            if "subaward_number" in row and line is None:
                yield *get_values(
                    row, ACTION_KEY[:4]
                ), None, None, None, allocated, "uncovered"
            elif "subaward_number" in row:
                precedes_obligation = (line["obligation_date"] or date.min) > (
                    row["subaward_action_date"] or date.max
                )
                source = get_values(line, ("line_id", "obligation_date", "original_fy"))
                yield *get_values(row, ACTION_KEY[:4]), *source, allocated, (
                    "in advance" if precedes_obligation else "covered"
                )


def subawards_after_deobligations(folder):
    subawards_by_award = group_by(
        drop_nulls(current_subawards(folder), "subaward_action_date"), "document_number"
    )
    for line in merged_lines(folder):
        if (line["obligated_amount"] or 0) < 0:
            award_subawards = (
                subawards_by_award[line["document_number"]]
                if line["obligation_date"]
                else []
            )
            subawards_in_window = [
                row
                for row in award_subawards
                if 1
                <= (row["subaward_action_date"] - line["obligation_date"]).days
                <= 90
            ]
            yield *get_values(line, ENTRY_COLUMNS), len(
                subawards_in_window
            ), sum_amounts(subawards_in_window, "subaward_amount")


def booking_bursts(folder):
    for award, lines in group_by(
        drop_nulls(merged_lines(folder), "obligation_date"), "document_number"
    ).items():
        sessions = []
        for line in sorted(lines, key=lambda line: line["obligation_date"]):
            if (
                not sessions
                or (line["obligation_date"] - sessions[-1][-1]["obligation_date"]).days
                > 7
            ):
                sessions.append([])
            sessions[-1].append(line)
        for session in sessions:
            start_date = session[0]["obligation_date"]
            end_date = session[-1]["obligation_date"]
            yield award, start_date, end_date, len(session), sum_amounts(
                session, "obligated_amount"
            )


def funding_flags(folder):
    lines = drop_nulls(
        read(folder, "obligations"), "obligation_date", "obligated_amount"
    )
    funding_dates_by_award = {
        award: {
            line["obligation_date"]
            for line in award_lines
            if line["obligated_amount"] > 0
        }
        for award, award_lines in group_by(lines, "document_number").items()
    }
    subawards = drop_nulls(
        read(folder, "subawards"), "document_number", "subaward_action_date"
    )
    for action in {get_values(row, ACTION_KEY) for row in subawards}:
        dates_in_window = [
            day
            for day in funding_dates_by_award.get(action[0], ())
            if 0 <= (action[2] - day).days <= 365
        ]
        yield *action, max(dates_in_window, default=None), not dates_in_window


def matching_vendors(folder):
    def tokenise(name):
        return set(
            "".join(
                char if category(char)[0] in "LN" else " " for char in name.lower()
            ).split()
        )

    tokens_by_vendor = {
        name: tokenise(name)
        for name in {row["vendor_name"] for row in read(folder, "award_register")}
        - {None}
    }
    for partner in {line["partner_name"] for line in budget_lines(folder)} - {
        None,
        "TBD",
    }:
        partner_tokens = tokenise(partner)
        candidates = [
            (vendor, len(partner_tokens & tokens), len(partner_tokens | tokens))
            for vendor, tokens in tokens_by_vendor.items()
            if partner_tokens & tokens
        ]
        matches = [
            (vendor, n_shared, n_shared / n_union)
            for vendor, n_shared, n_union in candidates
            if 10 * n_shared >= 7 * n_union
        ]
        yield from ((partner, *match) for match in matches or [(None, None, None)])


def audit_sample(folder):
    def priority(line):
        hash_value = int(
            sha256(f"2023-07-03:{line['line_id']}".encode()).hexdigest()[:13], 16
        )
        return Fraction(abs(line["obligated_amount"])) * 2**52 / (hash_value + 1)

    nonzero_lines = [line for line in merged_lines(folder) if line["obligated_amount"]]
    for office, lines in group_by(nonzero_lines, "managing_organization").items():
        ranked = sorted(lines, key=priority, reverse=True)
        threshold = float(priority(ranked[100])) if len(ranked) > 100 else 0.0
        for rank, line in enumerate(ranked[:100], 1):
            amount = line["obligated_amount"]
            estimate = max(abs(float(amount)), threshold) * (1 if amount > 0 else -1)
            yield line["line_id"], office, line[
                "document_number"
            ], amount, rank, threshold, estimate


def budget_lines(folder):
    return [
        line
        for line in read(folder, "budget_lines")
        if line["planning_cycle"] not in (None, FOOTER)
    ]


def funding_by_cycle(folder):
    def sum_funding(lines):
        return (
            sum_amounts(lines, "total_planned_funding")
            if drop_nulls(lines, "total_planned_funding")
            else None
        )

    for unit, lines in group_by(budget_lines(folder), "operating_unit").items():
        lines_by_cycle = group_by(lines, "planning_cycle")
        cycle_totals = [
            sum_funding(lines_by_cycle.pop(f"{year} COP", []))
            for year in range(2018, 2024)
        ]
        other_lines = [
            line for cycle_lines in lines_by_cycle.values() for line in cycle_lines
        ]
        yield unit, *cycle_totals, sum_funding(other_lines), len(
            other_lines
        ), sum_funding(lines)
