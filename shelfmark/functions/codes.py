"""Code values of the integrated library system.

These are the system's own numbers; sites may override them by passing other
values to the operators.
"""

from __future__ import annotations

# Transaction (event) types.
CHECKOUT = 6001
CHECKIN = 6002
HOLD_CREATED = 6005
HOLD_HELD = 6006
HOLD_EXPIRED = 6007
HOLD_UNCLAIMED = 6008
HOLD_DENIED = 6009
HOLD_PENDING = 6010
HOLD_NOT_SUPPLIED = 6011
HOLD_SHIPPED = 6012
HOLD_CANCELLED = 6013
HOLD_TRANSFERRED = 6058
HOLD_EVENTS = (6005, 6006, 6007, 6008, 6009, 6010, 6011, 6012, 6013)
ILL_REQUEST = 6033
ILL_INCOMING = 6035
ILL_OTHER = 6036
ILL_EVENTS = (6033, 6035, 6036)
STAFF_LOG_ON_OFF = (7200, 7201)
PATRON_REGISTRATION_MODIFIED = 2003
ITEM_CREATED_DELETED = (3007, 3008)

# Transaction detail subtypes and what their num_value holds.
SUB_MATERIAL_TYPE = 4
SUB_PATRON = 6
SUB_PATRON_CODE = 7
SUB_PATRON_ORGANIZATION = 13
SUB_BIB = 36
SUB_ITEM = 38
SUB_TITLE_STRING = 49
SUB_ITEM_STAT_CODE = 60
SUB_PATRON_BRANCH = 123
SUB_ITEM_BRANCH = 125
SUB_PICKUP_BRANCH = 130
SUB_CHECKOUT_TYPE = 145
SUB_ILL_DESTINATION = 149
SUB_ILL_REQUEST = 177
SUB_DUE_DATE = 186
SUB_HOLD_REQUEST = 233
SUB_SHELF_LOCATION = 296
SUB_WEB_CLIENT = 315

# Checkout types made through the lending network.
NETWORK_CHECKOUT_TYPES = (53, 55)

# Record statuses.
RECORD_FINAL = 1
RECORD_PROVISIONAL = 2

# Item statuses.
ITEM_IN = 1
ITEM_OUT = 2
ITEM_OUT_ILL = 3
ITEM_HELD = 4
ITEM_TRANSFERRED = 5
ITEM_IN_TRANSIT = 6
ITEM_ACTIVE_STATUSES = (1, 2, 3, 4, 6)
ITEM_LOST_WITHDRAWN = (7, 10, 11)

# Organization levels.
LEVEL_CONSORTIUM = 1
LEVEL_LIBRARY = 2
LEVEL_BRANCH = 3

# Other states.
ILL_STATUS_HOLD_EXPIRED = 10
SYS_HOLD_OUT_TO_PATRON = 17
OVERDUE_NOTICE_TYPES = (1, 12, 13)
DELIVERY_MAIL = 1

# Placeholder meaning "no date set".
NOT_SET_DATE = "2099-12-31"

# Names of the item statuses and delivery options the system ships with.
ITEM_STATUS_NAMES = {
    1: "In", 2: "Out", 3: "Out-ILL", 4: "Held", 5: "Transferred", 6: "In-Transit",
    7: "Lost", 8: "Claim Returned", 9: "Claim Never Had", 10: "Missing", 11: "Withdrawn",
}
DELIVERY_OPTION_NAMES = {1: "Mailing Address", 2: "Email Address", 3: "Phone 1", 8: "TXT Messaging"}
