"""The shop's host name and the URL paths used by the log analyses."""

HOST = "shop.example"
ORIGIN = f"https://{HOST}"

HOME_PATH = "/"
PRODUCT_PREFIX = "/p/"
API_PREFIX = "/api/"
SEARCH_PATH = "/search"
SEARCH_PARAMETER = "q"
BASKET_PATH = "/basket"
CHECKOUT_PATH = "/checkout"
PAYMENT_PATH = "/checkout/pay"
SIGNIN_PATH = "/account/signin"
