"""Declared schemas of the raw feeds.

Every raw column is a nullable string; declaring the schema (rather than
inferring it) keeps leading zeros, makes reads of a missing column fail fast,
and lets a read of an empty or absent table still produce typed columns.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Audit columns carried by every feed (boardings lack xtZhxgip).
AUDIT = (
    "xtLrsj xtLrrxm xtLrrid xtLrrbm xtLrrbmid xtLrip xtZhxgsj xtZhxgrxm xtZhxgrid "
    "xtZhxgrbm xtZhxgrbmid xtZhxgip xtZxbz xtZxyy"
).split()
AUDIT_NO_IP = [c for c in AUDIT if c != "xtZhxgip"]

# Delivery columns of notices and their log entries, spelled as upstream.
DELIVERY = (
    "sendChannel sendData sendStatus sendTime recievers recieveStatus recieverId "
    "recieverName recieverOrgCode recieverOrgName receiveNote disposers disposeStatus "
    "disposeType disposeId disposeName disposeOrgCode disposeOrgName disposeNote "
    "disposeTime disposeDeadLine disposeDeadLineStatus disposeDeadLineNoticeStatus "
    "retryCounts msgType xtZxyybz"
).split()

FEED_COLUMNS: dict[str, list[str]] = {
    "bookings": "rowkey xxId zjhm zjlx name cnName flightNo flightDate qfsj ddsj qfjcdm ddjcdm "
    "rksj lkzt mesState".split() + AUDIT,
    "checkins": "rowkey cNumber cType cnName name flightNo flightDate gender seat brdno ckitm loc "
    "dept dest leval depttm inf dttm ckipid ckiofc ckiagt sndr seqn type styp prsta gates ctct "
    "etFl etNo isGroup bsgs bagWgt sip wetm mesState appId".split() + AUDIT,
    "screenings": "rowkey idcard name flightNo flightDate brdno channelNo sctm sndr seqn dttm type "
    "styp dept isInOut mesState".split() + AUDIT,
    "boardings": "rowkey cNumber cType cnName name flightNo flightDate gate brdno brdst seat optm "
    "sndr seqn dttm type mesState wetm appId".split() + AUDIT_NO_IP,
    "arrivals": "rowkey snId zjhm flightNo flightDate qfjcdm ddjcdm qfsj ddsj name cnName lkzt csrq "
    "xb fjgj rksj mesState".split() + AUDIT,
    "alerts": "rowkey jgid jcid sjlyid flate bzxxid bkryid fshj fssj name cnName zjlx zjhm sjly "
    "rwgn fsdd rylx ryxl rydm ztunique data".split() + AUDIT,
    "alert_sources": "rowkey jcid bzxxid flate source sourceid name cnName zjlx zjhm fshj fssj "
    "czdd rysx bdlj zxlj sjzt ztbd zdbd bkbd".split() + AUDIT,
    "notices": "rowkey bussId recieversName receiveTime yjdj czfs".split() + DELIVERY + AUDIT,
    "notice_logs": "rowkey msgId bussId recieveTime disposeAvailable".split() + DELIVERY + AUDIT,
    "dict_items": "rowkey dictLabel itemValue itemName xtZxbz".split(),
    "facilities": "rowkey djk_pid djk zjgt_pid zjgt ajtdh ajtdmc jcszdm jcm sfxzqh sfm".split(),
    "run_log": "id endtime tjzq".split(),
}

# The four departure stages in anchor order, with the column holding the
# passenger's document number in each.
STAGES = ("booking", "checkin", "screening", "boarding")
STAGE_FEEDS = {"booking": "bookings", "checkin": "checkins", "screening": "screenings",
               "boarding": "boardings"}
DOCUMENT_COLUMN = {"bookings": "zjhm", "checkins": "cNumber", "screenings": "idcard",
                   "boardings": "cNumber", "arrivals": "zjhm"}

PASSENGER_FEEDS = ("bookings", "checkins", "screenings", "boardings", "arrivals")
VOLUME_FEEDS = PASSENGER_FEEDS + ("alerts", "alert_sources")
INVENTORY_TABLES = VOLUME_FEEDS + ("notices", "notice_logs", "dict_items", "facilities", "run_log")


def feed_schema(name: str) -> StructType:
    """All-string schema of a raw feed."""
    return StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS[name]])
