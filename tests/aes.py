"""AES cell encryption and decryption using ``javax.crypto``, independent of Spark's built-in functions."""

import base64
import binascii
import re

from py4j.protocol import Py4JJavaError


def encrypt_cell(spark, plaintext: bytes, key: bytes, iv: bytes) -> dict:
    ciphertext = _run_cipher(spark, "ENCRYPT_MODE", plaintext, key, iv)
    return {
        "ciphertext": base64.b64encode(ciphertext).decode(),
        "iv": base64.b64encode(iv).decode(),
    }


def decrypt_cell(spark, cell: dict | None, key: bytes | None) -> bytes | None:
    """Return the cell's plaintext, or None if it cannot be decrypted."""
    if cell is None or key is None or cell["ciphertext"] is None or cell["iv"] is None:
        return None
    try:
        ciphertext, iv = (
            binascii.a2b_base64(cell[field], strict_mode=True)
            for field in ("ciphertext", "iv")
        )
        return (
            _run_cipher(spark, "DECRYPT_MODE", ciphertext, key, iv)
            if ciphertext and len(iv) == 16
            else None
        )
    except (ValueError, Py4JJavaError):
        return None


def decrypt_gcm_cell(spark, cell: dict | None, key: bytes, aad: str) -> bytes | None:
    """Return a GCM cell's plaintext, or None if the cell is null or fails authentication."""
    if cell is None:
        return None
    crypto, (ciphertext, iv) = spark._jvm.javax.crypto, (
        base64.b64decode(cell[field], validate=True) for field in cell
    )
    cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
    parameters = crypto.spec.SecretKeySpec(key, "AES"), crypto.spec.GCMParameterSpec(
        128, iv
    )
    cipher.init(crypto.Cipher.DECRYPT_MODE, *parameters)
    cipher.updateAAD(aad.encode())
    try:
        return bytes(cipher.doFinal(ciphertext))
    except Py4JJavaError:
        return None


def parse_number(plaintext: bytes | None, data_type: str) -> int | float | None:
    text = (plaintext or b"").decode("latin-1")
    if data_type == "int":
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN", text)
        else None
    )


def _run_cipher(spark, mode: str, data: bytes, key: bytes, iv: bytes) -> bytes:
    cipher_class, key_class, iv_class, modes = _get_jvm_crypto(spark)
    cipher = cipher_class.getInstance("AES/CBC/PKCS5Padding")
    cipher.init(modes[mode], key_class(key, "AES"), iv_class(iv))
    return bytes(cipher.doFinal(data))


def _get_jvm_crypto(spark):
    jvm = spark._jvm
    names = ("Cipher", "spec.SecretKeySpec", "spec.IvParameterSpec")
    return *(getattr(jvm, f"javax.crypto.{name}") for name in names), {
        "ENCRYPT_MODE": 1,
        "DECRYPT_MODE": 2,
    }
