"""Schemas of the listings and reviews tables. Imports store undeclared fields in the `extra` map column."""

LISTING_FIELDS = {
    "id": "bigint",
    "last_scraped": "date",
    "name": "string",
    "description": "string",
    "host_id": "bigint",
    "host_name": "string",
    "host_response_rate": "percent",
    "neighbourhood_cleansed": "string",
    "smart_location": "string",
    "city": "string",
    "state": "string",
    "zipcode": "string",
    "latitude": "double",
    "longitude": "double",
    "property_type": "string",
    "room_type": "string",
    "bedrooms": "int",
    "bathrooms": "double",
    "accommodates": "int",
    "amenities": "list",
    "price": "double",
    "minimum_nights_avg_ntm": "double",
    "calendar_updated": "string",
    "cancellation_policy": "string",
    "number_of_reviews": "int",
    "require_guest_phone_verification": "boolean",
}

REVIEW_FIELDS = {
    "id": "bigint",
    "listing_id": "bigint",
    "date": "date",
    "reviewer_id": "bigint",
    "reviewer_name": "string",
    "comments": "string",
}

FIELDS = {"listings": LISTING_FIELDS, "reviews": REVIEW_FIELDS}
