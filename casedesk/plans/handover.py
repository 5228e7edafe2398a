"""Handover notes and classification of cases as redistributed, shared, returning or new."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from casedesk.functions import filled, is_true
from casedesk.functions.names import fold, upper_trim
from casedesk.functions.times import date_text, stamp_text
from casedesk.plans.assignment import NEW, REDISTRIBUTED, RETURNING
from casedesk.plans.history import get_case_handlers
from casedesk.plans.roster import LEAVING, status_sort_key, roster_lookup, roster_status
from casedesk.plans.worklist import reviewed_worklist
from casedesk.sources.desk import Desk

# Display labels for the phases, from highest to lowest precedence.
REDISTRIBUTED_LABEL = "🔄 Redistribuição"
SHARED_LABEL = "⚠️ Demanda Compartilhada"
RETURN_LABEL = "↩️ Retorno"
NEW_LABEL = "🆕 Novo"
ANCHOR_PHASE_LABELS = {
    REDISTRIBUTED: REDISTRIBUTED_LABEL,
    RETURNING: RETURN_LABEL,
    NEW: NEW_LABEL,
}

# The columns that name the roster groups a case belongs to.
CASE_GROUPS = ("process_name", "complement_name")

# Handover note templates. Shared and returning cases use the OPEN variant if no step is closed yet.
REDISTRIBUTED_NOTE = "🤖 Atividade finalizada pela última vez pelo analista substituído {closer} em {time}"
SHARED_NOTE = "🤖 O analista {closer} fechou pela última vez em {last_time}. {advice}"
SHARED_OPEN_NOTE = "🤖 O analista {closer} assumiu sua demanda.{advice}"
RETURN_NOTE = "🤖 Atividade finalizada pela última vez pelo analista em {own_time}"
RETURN_OPEN_NOTE = "🤖 Atividade assumida pelo analista em {day}"
NO_TIME = "DATA/HORA NÃO ENCONTRADAS"
SHARED_CASE_ADVICE = (
    "Se organize com colega para definir quem dará continuidade na demanda. Lembrando que a "
    "recomendação é de seguir a fidelização de casos, salvo exceções de cobertura."
)


def with_assignee_status(desk: Desk, cases: DataFrame) -> DataFrame:
    """Add the assignee's roster `status` across the case's groups, and the `withheld` flag."""
    df = _with_roster_entries(desk, cases, fold("analyst"), "own_standing")
    sort_keys = transform(
        "own_standing", lambda entry: status_sort_key(entry["status"])
    )
    df = df.withColumn("status", array_min(sort_keys)["status"])
    return df.withColumn("withheld", col("status").eqNullSafe(LEAVING.upper()))


def with_handover(desk: Desk, cases: DataFrame, handlers: DataFrame) -> DataFrame:
    """Classify rows from `with_assignee_status`, given each case's `closer` and `closes`.

    Adds the flags `is_redistributed`, `is_shared` and `is_return`, the `replaced_analyst` and
    the `handover` note, and sets `phase` to the label of the first true flag.
    """
    joined = cases.join(handlers, "case_id", "left")
    df = _with_roster_entries(desk, joined, col("closer.name_key"), "closer_standing")
    analyst = fold("analyst")
    both_active = zip_with(
        "own_standing.any_active",
        "closer_standing.any_active",
        lambda left, right: left & right,
    )
    is_other_analyst = col("closer.name_key") != analyst
    flagged = df.withColumns(
        {
            "is_redistributed": is_true(
                array_contains("closer_standing.status", LEAVING.upper())
            ),
            "is_shared": is_true(is_other_analyst & array_contains(both_active, True)),
            "is_return": is_true(map_contains_key("closes", analyst)),
            "own_close": try_element_at("closes", analyst),
        }
    )
    label = _value_by_phase(REDISTRIBUTED_LABEL, SHARED_LABEL, RETURN_LABEL)
    return flagged.withColumns(
        {
            "phase": label.otherwise(NEW_LABEL),
            "replaced_analyst": when(col("is_redistributed"), col("closer.agent_name")),
            "handover": _handover_note_column(),
        }
    ).drop("closer", "closes", "own_close", "own_standing", "closer_standing")


def classified_worklist(desk: Desk) -> DataFrame:
    """Return the full reviewed worklist with status, phase and handover note."""
    cases = with_assignee_status(desk, reviewed_worklist(desk))
    return with_handover(desk, cases, get_case_handlers(desk))


def assignee_status(desk: Desk) -> DataFrame:
    """Return the assignee's roster status for each worklist case's process or complement."""
    df = with_assignee_status(desk, reviewed_worklist(desk))
    return df.select("case_id", "analyst", "status", "withheld")


def phase_precedence(desk: Desk) -> DataFrame:
    """Classify worklist cases as redistributed, shared, returning or new, in precedence order."""
    return classified_worklist(desk).select(
        "case_id",
        "analyst",
        "is_redistributed",
        "is_shared",
        "is_return",
        "phase",
        "replaced_analyst",
    )


def handover_note(desk: Desk) -> DataFrame:
    """Return a note for each worklist case stating who previously handled it and when."""
    return classified_worklist(desk).select("case_id", col("handover").alias("note"))


def phase_agreement(desk: Desk) -> DataFrame:
    """Count worklist cases by reviewed anchor phase and classified phase.

    The two follow different rules, so this exposes mismatches between analyst views and reports.
    """
    labels = [
        when(upper_trim("phase") == phase, label)
        for phase, label in ANCHOR_PHASE_LABELS.items()
    ]
    cases = reviewed_worklist(desk).withColumn(
        "anchor_phase", coalesce(*labels, "phase")
    )
    classified = with_handover(
        desk, with_assignee_status(desk, cases), get_case_handlers(desk)
    )
    return classified.groupBy(
        "anchor_phase", col("phase").alias("classified_phase")
    ).agg(count("*").alias("cases"))


def _with_roster_entries(
    desk: Desk, cases: DataFrame, name_key: Column, output_col: str
) -> DataFrame:
    """Add an array of the analyst's roster entries for the case's process and complement."""
    entry = struct("group_key", struct("status", "any_active"))
    entries_by_analyst = (
        roster_status(desk)
        .groupBy("name_key")
        .agg(map_from_entries(collect_list(entry)).alias("entries"))
    )
    keyed = cases.withColumn("name_key", name_key)
    joined = keyed.join(roster_lookup(desk, entries_by_analyst), "name_key", "left")
    entries = [try_element_at("entries", upper_trim(group)) for group in CASE_GROUPS]
    return joined.withColumn(output_col, array(*entries)).drop("name_key", "entries")


def _value_by_phase(
    redistributed: Column | str, shared: Column | str, returning: Column | str
) -> Column:
    return (
        when(col("is_redistributed"), redistributed)
        .when(col("is_shared"), shared)
        .when(col("is_return"), returning)
    )


def _handover_note_column() -> Column:
    assignee_time = stamp_text("own_close")
    closer_time = stamp_text("closer.closed_at")
    display_time = when(col("is_return"), assignee_time).otherwise(closer_time)
    format_note = partial(
        filled, closer="closer.agent_name", advice=lit(SHARED_CASE_ADVICE)
    )
    return _value_by_phase(
        format_note(REDISTRIBUTED_NOTE, time=coalesce(display_time, lit(NO_TIME))),
        coalesce(
            format_note(SHARED_NOTE, last_time=closer_time),
            format_note(SHARED_OPEN_NOTE),
        ),
        coalesce(
            format_note(RETURN_NOTE, own_time=assignee_time),
            format_note(RETURN_OPEN_NOTE, day=date_text("started_at")),
        ),
    )
