"""Business constants used as defaults throughout the package.

Every threshold here can be overridden by the keyword arguments of the operator that uses it.
"""

# Carrier label that the DHL-specific features, segment models and price rules apply to.
DHL = "DHL"

# Carriers that share one pooled cost model.
POOLED_CARRIERS = ("UPS", "FedEx", "Amazon Logistics", "LaserShip", "OnTrac", "USPS")

# Carriers offered for quoting when shipment history has no carrier at all.
FALLBACK_CARRIERS = ("DHL", "UPS", "USPS", "FedEx")

# Label that stands for a missing carrier, origin or destination.
UNKNOWN = "Unknown"

# Arrow used in the model route key (no spaces) and in the display route label (with spaces).
MODEL_ROUTE_ARROW = "→"
DISPLAY_ROUTE_ARROW = " → "

# Mean earth radius in miles for great-circle distances.
EARTH_RADIUS_MILES = 3958.7613

# Distance above which DHL shipments get an extra price discount, and that discount.
DHL_LONG_DISTANCE_MILES = 1900.0
DHL_LONG_DISTANCE_FACTOR = 0.85

# DHL tier edges (right-closed bins numbered from 0).
DHL_DISTANCE_EDGES = (0, 500, 1000, 1500, 2000, 2500, 3000)
DHL_DISTANCE_EDGES_DETAILED = (0, 300, 600, 900, 1200, 1500, 1800, 2100, 2400, 3000)
DHL_WEIGHT_EDGES = (0, 10, 20, 30, 40, 50, 100)
DHL_WEIGHT_EDGES_DETAILED = (0, 5, 10, 15, 20, 25, 30, 35, 40, 50, 100)

# DHL feature flags.
DHL_VERY_LONG_MILES = 2000.0
DHL_HEAVY_KG = 30.0
DHL_VERY_HEAVY_KG = 35.0

# DHL segment models: (segment, condition description) and the minimum rows to train each.
DHL_LONG_MIN_ROWS = 11      # more than 10 rows
DHL_HEAVY_MIN_ROWS = 6      # more than 5 rows
DHL_NORMAL_MIN_ROWS = 30    # at least 30 rows

# Calibration and blending need at least this many rows per carrier.
MIN_CALIBRATION_ROWS = 5

# Transit history backoff needs this many rows to use a level's quartiles.
MIN_BACKOFF_ROWS = 6

# Distance bands (upper bound in miles, low days, high days) used when a lane has no history.
DISTANCE_TRANSIT_BANDS = ((250, 1, 2), (600, 2, 4), (1200, 3, 6), (2000, 4, 7))
DISTANCE_TRANSIT_BEYOND = (5, 9)

# Weeks of the cost series run Tuesday to Monday; spans shorter than this many days are weekly.
WEEKLY_SPAN_DAYS = 92

# Number of hashed route slots in the model feature vector.
ROUTE_HASH_SLOTS = 256

# Default number of routes in the top-route reports.
TOP_ROUTES_DEFAULT = 15
TOP_DESTINATIONS = 15

# A lane's month enters the unit-cost index only with at least this many priced shipments.
LANE_INDEX_MIN_SHIPMENTS = 5
