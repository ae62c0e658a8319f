"""The event catalog: codes the jobs give meaning to, and the feature list.

An event type is the pair (logid, logdetailid), written "logid-logdetailid".
"""

from __future__ import annotations

from dataclasses import dataclass

REGISTER = (1, 1)        # account registration
LOGIN = (1, 2)           # login
CASH_PURCHASE = (2, 1)   # cash purchase
ITEM_BUY = (4, 1)        # item bought with cash or points
CHARACTER_BUY = (5, 1)   # character bought; summarized by no feature
SYSTEM_LOG_ID = 101      # client/system events, not account behavior


def code_text(code: tuple[int, int]) -> str:
    return f"{code[0]}-{code[1]}"


@dataclass(frozen=True)
class Extract:
    """One event type pulled out of the log with its payload columns."""

    name: str
    code: tuple[int, int]
    payload: tuple[str, ...]


# The thirteen event extracts of the retention study, with their payloads.
EXTRACTS = (
    Extract("item_buy", (4, 1), ("usecash", "usepoint", "itemidx", "mypoint")),
    Extract("social", (10, 100), ("socialtype",)),
    Extract("box_received", (108, 101), ("boxidx",)),
    Extract("tournament_start", (120, 2), ("result", "tournamenttype", "tournamentchannel",
                                           "buyintype", "buyinvalue", "r_key")),
    Extract("invite", (6, 100), ("hashed_talk_user_id",)),
    Extract("tournament_play", (3, 5), ("result", "getpoint", "mypoint", "totalmypoint",
                                        "prevtotalmypoint")),
    Extract("nickname_change", (20, 1), ("prevnickname", "updatenickname")),
    Extract("avatar_save", (20, 100), ("prevgender", "prevequipitems", "updategender",
                                       "updateequipitems")),
    Extract("tournament_entry", (120, 1), ("result", "tournamenttype", "tournamentchannel",
                                           "buyintype", "buyinvalue", "r_key")),
    Extract("box_buy", (108, 100), ("boxidx", "usecash", "mycash", "usepoint", "mypoint")),
    Extract("character_buy", (5, 1), ("characteridx", "usecash", "mycash", "usepoint",
                                      "mypoint")),
    Extract("login", (1, 2), ("mycash", "mypoint")),
    Extract("play", (3, 2), ("result", "getpoint", "mypoint", "totalmypoint",
                             "prevtotalmypoint")),
)

EXTRACTS_BY_NAME = {e.name: e for e in EXTRACTS}


@dataclass(frozen=True)
class Feature:
    """A daily per-account feature: a sum of, or a non-null count of, one column
    over that account-day's rows of one event type."""

    name: str
    code: tuple[int, int]
    kind: str      # "sum" or "count"
    column: str


# The fourteen retention features, in model input order.
FEATURES = (
    Feature("buy_item_usepoint", (4, 1), "sum", "usepoint"),
    Feature("num_buy_itemidx", (4, 1), "count", "itemidx"),
    Feature("buy_item_usecash", (4, 1), "sum", "usecash"),
    Feature("num_social_activity", (10, 100), "count", "socialtype"),
    Feature("num_get_randombox", (108, 101), "count", "boxidx"),
    Feature("num_tt_start", (120, 2), "count", "tournamenttype"),
    Feature("num_invite_buddy", (6, 100), "count", "hashed_talk_user_id"),
    Feature("num_tt_play", (3, 5), "count", "result"),
    Feature("num_change_nickname", (20, 1), "count", "updatenickname"),
    Feature("num_save_avatar", (20, 100), "count", "updategender"),
    Feature("num_tt_attend", (120, 1), "count", "r_key"),
    Feature("num_buy_randombox", (108, 100), "count", "boxidx"),
    Feature("num_login", (1, 2), "count", "now_2"),
    Feature("num_play", (3, 2), "count", "result"),
)

FEATURE_NAMES = [f.name for f in FEATURES]

# The twelve event types that feed at least one feature.
FEATURE_CODES = tuple(dict.fromkeys(f.code for f in FEATURES))
