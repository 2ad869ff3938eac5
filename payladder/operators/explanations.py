"""Generate a short plain-language explanation of each bonus: the total, its components and how to increase it.

Explanations are rendered from the results using fixed templates, so the figures match the actual
payout, the output is deterministic, and no personal data leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from payladder.functions.exact import to_money_decimal
from payladder.functions.expressions import Sql, case_when, literal, with_columns
from payladder.operators.advice import with_standing
from payladder.operators.insights import (
    PERIOD_LABEL,
    consultant_bonus,
    with_peer_averages,
)
from payladder.operators.payouts import COMPONENT_COLUMNS
from payladder.plans import DEFAULT_PLAN, Plan, Role
from payladder.plans.rules import case_by_role


@dataclass(frozen=True)
class MessageTemplates:
    """Sentence templates and payout component labels for one language."""

    greeting: str
    total: str
    no_role: str
    sources: str
    above_peers: str
    not_above_peers: str
    top_tier: str
    next_commission: str
    next_hours: str
    reach: str
    exceed: str
    efficiency: str
    timeline: str
    components: Mapping[str, str]
    quotes_advice: bool


SPANISH = MessageTemplates(
    greeting="Hola, {name}.",
    total="Tu bono de {period} es de {total}.",
    no_role="Aún no podemos calcular tu bono de {period} porque no tienes un plan válido. Pide que revisen tu ficha.",
    sources="Se compone de {sources}.",
    above_peers="Estás por encima del promedio de tu plan, que es de {mean}.",
    not_above_peers="El promedio de tu plan es de {mean}.",
    top_tier="Ya estás en el nivel más alto de tu plan.",
    next_commission="Llevas {value} de TCV; al {verb} {threshold} tu comisión sube al {award}% de todo el monto.",
    next_hours="Llevas {value} horas de proyecto; al {verb} {threshold} tu bono de utilización sube a {award}.",
    reach="llegar a",
    exceed="superar",
    efficiency="Ganas {award} más al {verb} un {share}% de tus horas en proyectos asignados.",
    timeline="Ganas {award} más al {verb} un {share}% de proyectos terminados a tiempo.",
    components={
        "company_booking_bonus": "por las ventas de la empresa",
        "recurring_business_bonus": "por el negocio recurrente",
        "individual_commission": "de comisión",
        "utilization_bonus": "por utilización",
        "efficiency_bonus": "por eficiencia",
        "timeline_bonus": "por entregas a tiempo",
        "customer_satisfaction_bonus": "por la satisfacción de los clientes",
        "mbo_bonus": "por tus objetivos",
    },
    quotes_advice=True,
)

ENGLISH = MessageTemplates(
    greeting="Hello, {name}.",
    total="Your bonus for {period} is {total}.",
    no_role="We cannot work out your bonus for {period} yet, as you have no valid plan. Have your record checked.",
    sources="It is made up of {sources}.",
    above_peers="You are above your plan's mean of {mean}.",
    not_above_peers="Your plan's mean is {mean}.",
    top_tier="You are already in the top tier of your plan.",
    next_commission="You have {value} of TCV; once you {verb} {threshold}, you earn {award}% of all of it.",
    next_hours="You have {value} project hours; once you {verb} {threshold}, your utilization bonus rises to {award}.",
    reach="reach",
    exceed="exceed",
    efficiency="You earn {award} more once you {verb} {share}% of your hours on assigned projects.",
    timeline="You earn {award} more once you {verb} {share}% of projects finished on time.",
    components={
        "company_booking_bonus": "for company bookings",
        "recurring_business_bonus": "for recurring business",
        "individual_commission": "in commission",
        "utilization_bonus": "for utilization",
        "efficiency_bonus": "for efficiency",
        "timeline_bonus": "for finishing on time",
        "customer_satisfaction_bonus": "for customer satisfaction",
        "mbo_bonus": "for your objectives",
    },
    # Omit recommendations because the default plan's are written in Spanish.
    quotes_advice=False,
)

LANGUAGES = {"es": SPANISH, "en": ENGLISH}


def build_advisor_explanations(
    results: DataFrame, plan: Plan = DEFAULT_PLAN, phrases: MessageTemplates = SPANISH
) -> DataFrame:
    """Return one ``explanation`` per consultant, based on their latest result."""
    return explain(consultant_bonus(with_peer_averages(results)), plan, phrases)


def explain(compared: DataFrame, plan: Plan, phrases: MessageTemplates) -> DataFrame:
    """Return one ``explanation`` per row of ``compared``, which must already include peer averages."""
    component_structs = ", ".join(
        f"struct({name} AS amount, {literal(phrases.components[name])} AS label)"
        for name in COMPONENT_COLUMNS
    )
    nonzero_components = f"filter(array({component_structs}), part -> part.amount <> 0)"
    component_descriptions = f"transform({nonzero_components}, part -> concat({_format_dollars('part.amount')}, ' ', part.label))"
    peer_mean = _format_dollars("avg_total_bonus")
    sentences = [
        _render_template(
            phrases.total, period=PERIOD_LABEL, total=_format_dollars("total_bonus")
        ),
        _render_template(
            phrases.sources,
            sources=f"IF(total_bonus = 0, NULL, concat_ws(', ', {component_descriptions}))",
        ),
        f"IF(is_above_average, {_render_template(phrases.above_peers, mean=peer_mean)}, {_render_template(phrases.not_above_peers, mean=peer_mean)})",
        case_by_role(plan, lambda role: _describe_next_tiers(role, phrases)),
        *(["recommendation"] if phrases.quotes_advice else []),
    ]
    body = case_when(
        [
            (
                "total_bonus IS NULL",
                _render_template(phrases.no_role, period=PERIOD_LABEL),
            )
        ],
        _join_sentences(sentences),
    )
    explanation = _join_sentences(
        [
            _render_template(
                phrases.greeting, name="nullif(trim(consultant_name), '')"
            ),
            body,
        ]
    )
    return with_columns(
        with_standing(compared, plan), period=PERIOD_LABEL, explanation=explanation
    ).select(
        "consultant_id",
        "consultant_name",
        "plan_type",
        "period",
        "total_bonus",
        "explanation",
    )


def _describe_next_tiers(role: Role, phrases: MessageTemplates) -> Sql:
    """Describe the next tier of the role's main measure and the first tier of any unearned efficiency or timeline bonus."""
    verb = f"IF(must_exceed, {literal(phrases.exceed)}, {literal(phrases.reach)})"
    if role.commission:
        template = phrases.next_commission
        format_value = _format_dollars
        award = _format_number("100 * next_award")
    else:
        template = phrases.next_hours
        format_value = _format_number
        award = _format_dollars("next_award")
    next_tier_hint = _render_template(
        template,
        value=format_value("current_value"),
        verb=verb,
        threshold=format_value("next_threshold"),
        award=award,
    )
    sentences = [
        f"IF(next_threshold IS NULL, {literal(phrases.top_tier)}, {next_tier_hint})"
    ]

    for tiers, bonus_column, template in (
        (role.efficiency, "efficiency_bonus", phrases.efficiency),
        (role.timeline, "timeline_bonus", phrases.timeline),
    ):
        if tiers:
            first_tier = tiers[0]
            hint = _render_template(
                template,
                award=_format_dollars(literal(first_tier.award)),
                verb=literal(phrases.reach if first_tier.inclusive else phrases.exceed),
                share=_format_number(literal(first_tier.threshold * 100)),
            )
            sentences.append(f"IF({bonus_column} = 0, {hint}, NULL)")
    return _join_sentences(sentences)


def _render_template(template: str, **values: Sql) -> Sql:
    """Build SQL that renders ``template``. A null placeholder makes the sentence null, so it is skipped when joined."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts += [literal(text), values[field]] if field else [literal(text)]
    return f"concat({', '.join(parts)})"


def _join_sentences(sentences: list[Sql]) -> Sql:
    return f"concat_ws(' ', {', '.join(sentences)})"


def _format_dollars(amount: Sql) -> Sql:
    return f"concat('$', format_number(round({to_money_decimal(amount)}, 2), 2))"


def _format_number(value: Sql) -> Sql:
    """Format a number, rounding down so that a value just below a tier threshold does not appear to meet it."""
    return f"format_number(floor(CAST({value} AS DECIMAL(27, 9)), 2), '#,##0.##')"
