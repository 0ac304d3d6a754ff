"""The seven yes/no topics of an alert and the link ids that define them.

Cause topics come from category links, infrastructure topics from infrastructure links.
An alert can carry any number of topics.
"""

# Category ids of the three cause topics: fault, maintenance, bad weather.
CAUSE_TOPICS = {"guasto": 101, "manutenzione": 102, "maltempo": 103}

# Infrastructure ids of the four infrastructure topics: water, road, telecoms, electricity.
INFRASTRUCTURE_TOPICS = {"idrico": 48, "stradale": 49, "telecomunicazioni": 50, "elettrico": 51}

TOPICS = [*CAUSE_TOPICS, *INFRASTRUCTURE_TOPICS]

# Order of the seven logistic flag columns in the classification history table.
HISTORY_FLAGS = ["maltempo", "manutenzione", "guasto", "idrica", "stradale", "telecomunicazioni", "elettrica"]
HISTORY_FLAGS_2 = [f + "2" for f in HISTORY_FLAGS]
HISTORY_COLUMNS = ["id", "notizia", *HISTORY_FLAGS, *HISTORY_FLAGS_2, "created_at", "updated_at"]

# The history's name for each topic's flag.
HISTORY_NAMES = {t: {"idrico": "idrica", "elettrico": "elettrica"}.get(t, t) for t in TOPICS}

MODELS = ["logistic", "perceptron"]

# The fourteen scoring flags, <topic>_<model>, logistic first.
SCORE_FLAGS = [f"{t}_{m}" for m in MODELS for t in TOPICS]
