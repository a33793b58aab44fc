"""Declared schemas of the raw extracts.

Every reader binds a file to one of these specs and fails on a missing or
mistyped column, so type drift in a delivery stops a job at load time instead
of surfacing as wrong numbers later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AMOUNT = T.DecimalType(20, 2)   # money amounts
PRICE = T.DecimalType(20, 8)    # prices, rates and share counts
L, S, D = T.LongType(), T.StringType(), T.DateType()


@dataclass(frozen=True)
class TableSpec:
    """A table name, its declared columns and how a source binds them.

    ``by_position`` marks sources whose column names are not trusted, so
    columns are bound in declared order and renamed.
    """

    name: str
    schema: T.StructType
    by_position: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


QUOTE_FEED = TableSpec("quote_feed", _struct(
    ("fund_id", L), ("index_code", S), ("quote_date", D), ("value", PRICE),
    ("received_at", T.TimestampType())))

FUND_REGISTER = TableSpec("fund_register", _struct(
    ("tax_id", S), ("fund_name", S), ("visible_portal", T.IntegerType()),
    ("visible", T.IntegerType())), by_position=True)

FUND_ACCOUNT = TableSpec("fund_account", _struct(
    ("tax_id", S), ("account_code", L)), by_position=True)

WATCH_LIST = TableSpec("watch_list", _struct(("client_id", L), ("added_on", D)))

EQUITY_POS = TableSpec("equity_pos", _struct(
    ("cod_cli", L), ("idt_ativ", L), ("nome_cli", S), ("cod_isin", S), ("tipo_merc", S),
    ("cod_neg", S), ("qtde_tot", L), ("qtde_disp", L)))

DIVIDEND_POS = TableSpec("dividend_pos", _struct(
    ("cod_cli", L), ("cod_isin", S), ("qtde_prov", L), ("val_prov", AMOUNT),
    ("data_deb_subs", D), ("data_aqui_titu", D)))

FUTURES_POS = TableSpec("futures_pos", _struct(
    ("cd_cliente", L), ("nm_cliente", S), ("cd_commod", S), ("cd_serie", S),
    ("dt_datmov", D), ("qt_posatu", L), ("vl_ajupos", AMOUNT)))

FUND_POS = TableSpec("fund_pos", _struct(
    ("codigo", L), ("nm_cliente", S), ("codigofundosinacor", L), ("nm_abreviado", S),
    ("qtdcotas", PRICE), ("valoraplicacao", AMOUNT), ("valorcorrigido", AMOUNT),
    ("valorresgate", AMOUNT)))

COLLATERAL_POS = TableSpec("collateral_pos", _struct(
    ("id", L), ("cod_cli", L), ("garantia_depositada", AMOUNT),
    ("garantia_requerida", AMOUNT)), by_position=True)

PLEDGED_ASSET = TableSpec("pledged_asset", _struct(
    ("id", L), ("dataposicao", D), ("cod", L), ("tipo", S), ("ativo", S),
    ("datadeposito", D), ("datavencimento", D), ("codigonegociacao", S), ("empresa", S),
    ("quantidade", L), ("valor", AMOUNT)), by_position=True)

LENT_POS = TableSpec("lent_pos", _struct(
    ("cod_cli", L), ("cod_isin", S), ("tipo_merc_btc", S), ("tipo_merc", S),
    ("qtde_acoe", L), ("prec_med", PRICE), ("taxa_remu", PRICE), ("val_brut", AMOUNT),
    ("val_ir", AMOUNT), ("val_liq", AMOUNT), ("val_brut_doad", AMOUNT)))

BORROWED_POS = TableSpec("borrowed_pos", _struct(
    ("cod_cli", L), ("cod_isin", S), ("prec_med", PRICE), ("taxa_remu", PRICE),
    ("taxa_comi", PRICE), ("qtde_acoe_orig", L), ("val_brut", AMOUNT), ("val_comi", AMOUNT),
    ("val_brut_doad", AMOUNT), ("val_liq", AMOUNT), ("val_emol_cblc", AMOUNT)))

BOOKS = (EQUITY_POS, DIVIDEND_POS, FUTURES_POS, FUND_POS, COLLATERAL_POS, PLEDGED_ASSET,
         LENT_POS, BORROWED_POS)

ALL_TABLES = {s.name: s for s in (QUOTE_FEED, FUND_REGISTER, FUND_ACCOUNT, WATCH_LIST, *BOOKS)}
